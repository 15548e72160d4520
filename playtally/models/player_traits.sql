SELECT
    account_idx,
    count(*) AS sessions,
    count(DISTINCT log_time::DATE) AS login_days,
    (SELECT coalesce(sum(play_time_sec), 0)::BIGINT FROM logout_log
     WHERE account_idx = logins.account_idx AND log_time IS NOT NULL AND play_time_sec BETWEEN 1 AND 604800
    ) AS play_seconds,
    (SELECT coalesce(sum(real_price), 0)::BIGINT FROM purchase_cash_log
     WHERE account_idx = logins.account_idx AND log_time IS NOT NULL AND real_price > 0
    ) AS revenue
FROM login_log AS logins
WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
GROUP BY account_idx
