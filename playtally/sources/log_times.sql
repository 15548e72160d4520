-- The time and load time of every row of every log.
SELECT 'signup_log' AS log_name, log_time AS event_time, load_time FROM signup_log
UNION ALL SELECT 'daily_unique_login', login_date, load_time FROM daily_unique_login
UNION ALL SELECT 'purchase_cash_log', log_time, load_time FROM purchase_cash_log
UNION ALL SELECT 'ccu_log', ccu_time, load_time FROM ccu_log
UNION ALL SELECT 'withdrawal_log', log_time, load_time FROM withdrawal_log
UNION ALL SELECT 'logout_log', log_time, load_time FROM logout_log
UNION ALL SELECT 'login_log', log_time, load_time FROM login_log
UNION ALL SELECT 'effective_signup', create_time, load_time FROM effective_signup
