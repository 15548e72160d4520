WITH activity (kind, event_time, member, amount) AS (
    SELECT 'signup', log_time, device_key, NULL FROM signup_log
    UNION ALL
    SELECT 'active', login_date, account_idx::VARCHAR, NULL FROM daily_unique_login WHERE login_date = login_date::DATE
    UNION ALL SELECT 'purchase', log_time, account_idx::VARCHAR, real_price FROM purchase_cash_log
    UNION ALL SELECT 'login', log_time, NULL, NULL FROM login_log
    UNION ALL SELECT 'logout', log_time, NULL, play_time_sec FROM logout_log
    UNION ALL SELECT 'ccu', ccu_time, NULL, ccu_count FROM ccu_log
), placed AS (
    SELECT *, date_trunc(period_kind, event_time)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM activity WHERE event_time IS NOT NULL)
)
SELECT
    period_kind,
    period_start,
    count(*) FILTER (kind = 'signup') AS signups,
    count(DISTINCT [member]) FILTER (kind = 'signup') AS signup_devices,
    count(DISTINCT [member]) FILTER (kind = 'active') AS active_users,
    count(DISTINCT [member]) FILTER (kind = 'purchase') AS paying_users,
    coalesce(sum(amount) FILTER (kind = 'purchase'), 0)::BIGINT AS revenue,
    count(*) FILTER (kind = 'login') AS sessions,
    coalesce(sum(amount) FILTER (kind = 'logout'), 0)::BIGINT AS play_seconds,
    coalesce(max(amount) FILTER (kind = 'ccu'), 0)::BIGINT AS peak_ccu,
    coalesce(
        last(event_time ORDER BY amount, event_time) FILTER (kind = 'ccu' AND amount IS NOT NULL),
        period_start::TIMESTAMP
    ) AS peak_ccu_time
FROM placed
GROUP BY period_kind, period_start
