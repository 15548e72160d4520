WITH instants AS (
    SELECT account_idx, log_time, count(*) AS copies,
        lag(log_time) OVER (PARTITION BY account_idx ORDER BY log_time) AS previous_time
    FROM login_log
    WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
    GROUP BY account_idx, log_time
), numbered AS (
    SELECT *, sum(if(log_time > previous_time + INTERVAL 30 MINUTE, 1, 0))
        OVER (PARTITION BY account_idx ORDER BY log_time) AS visit
    FROM instants
)
SELECT account_idx, min(log_time) AS first_login, max(log_time) AS last_login, sum(copies)::BIGINT AS logins
FROM numbered
GROUP BY account_idx, visit
