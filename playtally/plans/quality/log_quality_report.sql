WITH log_rows (log_name, event_time, load_time, account_idx, other_values, is_bad) AS (
    SELECT 'signup_log', log_time, load_time, account_idx, [device_key, location::VARCHAR, app_store::VARCHAR],
        coalesce(device_key, '') = ''
    FROM signup_log
    UNION ALL
    SELECT 'daily_unique_login', login_date, load_time, account_idx, [], login_date <> login_date::DATE
    FROM daily_unique_login
    UNION ALL
    SELECT 'purchase_cash_log', log_time, load_time, account_idx, [real_price::VARCHAR, order_key],
        coalesce(real_price, -1) < 0
    FROM purchase_cash_log
    UNION ALL
    SELECT 'ccu_log', ccu_time, load_time, NULL, [ccu_count::VARCHAR], coalesce(ccu_count, -1) < 0 FROM ccu_log
    UNION ALL
    SELECT 'withdrawal_log', log_time, load_time, account_idx, [log_type::VARCHAR], coalesce(log_type, 2) NOT IN (0, 1)
    FROM withdrawal_log
    UNION ALL
    SELECT 'logout_log', log_time, load_time, account_idx, [play_time_sec::VARCHAR], coalesce(play_time_sec, -1) < 0
    FROM logout_log
    UNION ALL
    SELECT 'login_log', log_time, load_time, account_idx, [device_key], coalesce(device_key, '') = '' FROM login_log
    UNION ALL
    SELECT 'effective_signup', create_time, load_time, account_idx, [], false FROM effective_signup
), counts AS (
    SELECT
        log_name,
        count(*) FILTER (event_time IS NULL) AS null_time,
        count(*) FILTER (event_time > load_time) AS time_after_load,
        count(*) - count(DISTINCT (event_time, account_idx, other_values)) AS repeated,
        count(*) FILTER (account_idx IS NULL) AS null_account,
        count(account_idx) - count(signed_up) AS unknown_account,
        count(*) FILTER (is_bad) AS bad_value
    FROM log_rows LEFT JOIN (SELECT DISTINCT account_idx, true AS signed_up FROM signup_log) USING (account_idx)
    GROUP BY log_name
)
SELECT log_name, check_name, coalesce(failed, 0) AS failed_rows, row_count AS total_rows
FROM (SELECT * FROM (${log_inventory}) LEFT JOIN counts USING (log_name))
UNPIVOT INCLUDE NULLS (
    failed FOR check_name IN (null_time, time_after_load, repeated, null_account, unknown_account, bad_value)
)
WHERE (log_name, check_name) NOT IN (
    ('ccu_log', 'null_account'), ('ccu_log', 'unknown_account'),
    ('signup_log', 'unknown_account'), ('effective_signup', 'bad_value')
)
