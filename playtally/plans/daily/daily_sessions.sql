WITH dated AS (SELECT *, log_time::DATE AS day FROM login_log)
SELECT
    created_date,
    (SELECT count(*) FROM dated WHERE day = created_date) AS daily_sessions
FROM (${spanned_dates})
