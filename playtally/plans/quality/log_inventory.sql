WITH logs AS (
    SELECT unnest([
        'signup_log', 'daily_unique_login', 'purchase_cash_log', 'ccu_log',
        'withdrawal_log', 'logout_log', 'login_log', 'effective_signup'
    ]) AS name
)
SELECT
    name AS log_name,
    count(times.log_name) AS row_count,
    count(times.log_name) - count(event_time) AS untimed_rows,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM logs LEFT JOIN (${log_times}) AS times ON times.log_name = name
GROUP BY name
