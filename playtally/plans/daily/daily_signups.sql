WITH dated AS (SELECT *, log_time::DATE AS day FROM signup_log)
SELECT
    created_date,
    (SELECT count(*) FROM dated WHERE day = created_date) AS daily_signups
FROM (${spanned_dates})
