WITH dated AS (SELECT *, log_time::DATE AS day FROM withdrawal_log)
SELECT
    created_date,
    (SELECT count(*) FROM dated
     WHERE log_type = 0 AND day >= created_date AND log_time < created_date + INTERVAL 30 HOUR
    ) AS daily_withdrawal_cancellations
FROM (${spanned_dates})
