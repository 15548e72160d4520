WITH logins AS (
    SELECT account_idx, min(log_time) AS first_login, max(log_time) AS last_login, count(*) AS login_rows,
        count(DISTINCT log_time::DATE) AS dates, count(DISTINCT device_key) AS device_keys
    FROM login_log WHERE log_time IS NOT NULL GROUP BY account_idx
), logouts AS (
    SELECT account_idx, sum(play_time_sec) AS played FROM logout_log WHERE log_time IS NOT NULL GROUP BY account_idx
), spending AS (
    SELECT account_idx, count(*) AS orders, sum(real_price) AS spent
    FROM purchase_cash_log WHERE log_time IS NOT NULL GROUP BY account_idx
), closures AS (
    SELECT account_idx, first(log_type ORDER BY log_time DESC, log_type) FILTER (log_type IN (0, 1)) AS latest_code
    FROM withdrawal_log WHERE log_time IS NOT NULL GROUP BY account_idx
)
SELECT
    account_idx,
    signup_time,
    first_login,
    last_login,
    coalesce(login_rows, 0) AS sessions,
    coalesce(dates, 0) AS login_days,
    coalesce(device_keys, 0) AS devices,
    coalesce(played, 0)::BIGINT AS play_seconds,
    coalesce(orders, 0) AS purchases,
    coalesce(spent, 0)::BIGINT AS revenue,
    coalesce(latest_code = 1, false) AS is_closed
FROM (${first_signups})
FULL JOIN logins USING (account_idx)
FULL JOIN logouts USING (account_idx)
FULL JOIN spending USING (account_idx)
FULL JOIN closures USING (account_idx)
WHERE account_idx IS NOT NULL
