WITH logins AS (
    SELECT account_idx, log_time AS login_time,
        lead(log_time) OVER (PARTITION BY account_idx ORDER BY log_time) AS next_login
    FROM (SELECT DISTINCT account_idx, log_time FROM login_log WHERE account_idx IS NOT NULL AND log_time IS NOT NULL)
), logouts AS (
    SELECT account_idx, log_time, max(play_time_sec) AS length FROM logout_log
    WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT logins.*, log_time, length, log_time < coalesce(next_login, 'infinity') AS is_paired
    FROM logins ASOF LEFT JOIN logouts ON logins.account_idx = logouts.account_idx AND login_time <= log_time
)
SELECT
    account_idx,
    login_time,
    CASE WHEN is_paired THEN log_time END AS logout_time,
    (epoch_us(logout_time) - epoch_us(login_time)) // 1000000 AS measured_seconds,
    CASE WHEN is_paired THEN length END AS reported_seconds
FROM nearest
