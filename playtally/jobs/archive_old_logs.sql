WITH logs AS (
    SELECT unnest([
        'signup_log', 'daily_unique_login', 'purchase_cash_log', 'ccu_log',
        'withdrawal_log', 'logout_log', 'login_log', 'effective_signup'
    ]) AS log_name
), events AS (
    SELECT *, coalesce(event_time < DATE '2024-04-01' - 30, false) AS expired FROM (${log_times})
)
SELECT
    log_name,
    count(*) FILTER (NOT expired) AS live_rows,
    count(*) FILTER (expired) AS archived_rows,
    min(event_time) FILTER (NOT expired) AS first_live_time,
    max(event_time) FILTER (expired) AS last_archived_time,
    CASE log_name WHEN 'signup_log' THEN count(*) FILTER (event_time < DATE '2024-04-01') END AS total_users
FROM logs LEFT JOIN events USING (log_name)
GROUP BY log_name
