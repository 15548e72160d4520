WITH dated AS (SELECT *, log_time::DATE AS day FROM signup_log)
SELECT
    created_date,
    (SELECT count(DISTINCT [device_key]) FROM dated WHERE day = created_date) AS daily_signup_devices
FROM (${spanned_dates})
