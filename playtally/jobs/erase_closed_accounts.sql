WITH due AS (
    SELECT account_idx, true AS is_due
    FROM withdrawal_log
    WHERE account_idx IS NOT NULL AND log_type IN (0, 1) AND log_time < TIMESTAMP '2024-04-01 06:00:00'
    QUALIFY row_number() OVER (PARTITION BY account_idx ORDER BY log_time DESC, log_type) = 1
        AND log_type = 1 AND log_time <= TIMESTAMP '2024-04-01 06:00:00' - INTERVAL 720 HOUR
), events AS (
    SELECT 'signup_log' AS log_name, log_time AS event_time, account_idx, device_key AS token FROM signup_log
    UNION ALL SELECT 'daily_unique_login', login_date, account_idx, NULL FROM daily_unique_login
    UNION ALL SELECT 'purchase_cash_log', log_time, account_idx, order_key FROM purchase_cash_log
    UNION ALL SELECT 'withdrawal_log', log_time, account_idx, NULL FROM withdrawal_log
    UNION ALL SELECT 'logout_log', log_time, account_idx, NULL FROM logout_log
    UNION ALL SELECT 'login_log', log_time, account_idx, device_key FROM login_log
    UNION ALL SELECT 'effective_signup', create_time, account_idx, NULL FROM effective_signup
)
SELECT
    log_name,
    coalesce(event_time::DATE::VARCHAR, 'untimed') AS log_day,
    count(*) AS row_count,
    count(is_due) AS erased_rows,
    count(DISTINCT account_idx) FILTER (is_due) AS erased_accounts,
    count(DISTINCT account_idx) FILTER (is_due IS NULL) AS remaining_accounts,
    count(token) FILTER (is_due IS NULL) AS remaining_keys
FROM events LEFT JOIN due USING (account_idx)
GROUP BY ALL
