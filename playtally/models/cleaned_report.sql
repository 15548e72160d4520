WITH suspects AS (SELECT account_idx FROM (${suspicious_accounts}) WHERE is_suspicious),
signups AS (SELECT DISTINCT * EXCLUDE (load_time) FROM signup_log ANTI JOIN suspects USING (account_idx)),
effective AS (SELECT DISTINCT * EXCLUDE (load_time) FROM effective_signup ANTI JOIN suspects USING (account_idx)),
logins AS (SELECT DISTINCT * EXCLUDE (load_time) FROM login_log ANTI JOIN suspects USING (account_idx)),
logouts AS (SELECT DISTINCT * EXCLUDE (load_time) FROM logout_log ANTI JOIN suspects USING (account_idx)),
snapshots AS (SELECT DISTINCT * EXCLUDE (load_time) FROM daily_unique_login ANTI JOIN suspects USING (account_idx)),
originals AS (
    FROM purchase_cash_log
    QUALIFY coalesce(order_key, '') = '' OR 1 = row_number() OVER (
        PARTITION BY order_key ORDER BY log_time NULLS LAST, coalesce(real_price, 0) DESC, account_idx NULLS FIRST
    )
),
payments AS (SELECT DISTINCT * EXCLUDE (load_time) FROM originals ANTI JOIN suspects USING (account_idx)),
withdrawals AS (SELECT DISTINCT * EXCLUDE (load_time) FROM withdrawal_log ANTI JOIN suspects USING (account_idx)),
samples AS (SELECT DISTINCT * EXCLUDE (load_time) FROM ccu_log)
SELECT * FROM (
    -- The report reads the cleaned logs under the names of the raw ones.
    WITH signup_log AS (FROM signups),
    effective_signup AS (FROM effective),
    login_log AS (FROM logins),
    logout_log AS (FROM logouts WHERE play_time_sec BETWEEN 1 AND 604800),
    daily_unique_login AS (FROM snapshots),
    purchase_cash_log AS (FROM payments),
    withdrawal_log AS (FROM withdrawals),
    ccu_log AS (FROM samples WHERE ccu_count >= 0),
    dated AS (
        SELECT log_time::DATE AS day FROM signup_log
        UNION SELECT create_time::DATE FROM effective_signup
        UNION SELECT log_time::DATE FROM login_log
        UNION SELECT log_time::DATE FROM logout_log
        UNION SELECT login_date::DATE FROM daily_unique_login
        UNION SELECT log_time::DATE FROM purchase_cash_log
        UNION SELECT log_time::DATE FROM withdrawal_log
        UNION SELECT ccu_time::DATE FROM ccu_log
    )
    SELECT * FROM (${spanned_report})
)
