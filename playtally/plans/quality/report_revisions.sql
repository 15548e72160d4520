WITH dated AS (SELECT unnest([event_time::DATE, load_time::DATE]) AS day FROM (${log_times})),
signups AS (FROM signup_log WHERE (load_time < log_time::DATE + INTERVAL 30 HOUR) IS NOT false),
effective AS (FROM effective_signup WHERE (load_time < create_time::DATE + INTERVAL 30 HOUR) IS NOT false),
logins AS (FROM login_log WHERE (load_time < log_time::DATE + INTERVAL 30 HOUR) IS NOT false),
logouts AS (FROM logout_log WHERE (load_time < log_time::DATE + INTERVAL 30 HOUR) IS NOT false),
snapshots AS (FROM daily_unique_login WHERE (load_time < login_date::DATE + INTERVAL 30 HOUR) IS NOT false),
payments AS (FROM purchase_cash_log WHERE (load_time < log_time::DATE + INTERVAL 30 HOUR) IS NOT false),
withdrawals AS (FROM withdrawal_log WHERE (load_time < log_time::DATE + INTERVAL 30 HOUR) IS NOT false),
samples AS (FROM ccu_log WHERE (load_time < ccu_time::DATE + INTERVAL 30 HOUR) IS NOT false),
early AS (
    -- The report reads the punctual rows under the names of the raw logs.
    WITH signup_log AS (FROM signups),
    effective_signup AS (FROM effective),
    login_log AS (FROM logins),
    logout_log AS (FROM logouts),
    daily_unique_login AS (FROM snapshots),
    purchase_cash_log AS (FROM payments),
    withdrawal_log AS (FROM withdrawals),
    ccu_log AS (FROM samples)
    SELECT * FROM (${spanned_report})
)
SELECT
    created_date,
    type,
    if(
        type = 1,
        (SELECT count(*)::VARCHAR FROM signup_log
         WHERE log_time::DATE <= created_date AND (load_time < created_date + INTERVAL 30 HOUR) IS NOT false),
        nullif(concat(early.value_int, early.value_bigint, early.value_nvarchar, early.value_date), '')
    ) AS first_value,
    nullif(concat(late.value_int, late.value_bigint, late.value_nvarchar, late.value_date), '') AS settled_value
FROM early JOIN (${spanned_report}) AS late USING (created_date, type)
WHERE first_value IS DISTINCT FROM settled_value
