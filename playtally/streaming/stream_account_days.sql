SELECT
    log_time::DATE AS created_date,
    account_idx,
    count(DISTINCT log_time) AS logins,
    min(log_time) AS first_login,
    max(log_time) AS last_login
FROM login_log
WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
GROUP BY ALL
