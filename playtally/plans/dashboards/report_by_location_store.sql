WITH codes AS (${signup_origins}),
activity (kind, event_time, account_idx, amount) AS (
    SELECT 'signup', log_time, account_idx, NULL FROM signup_log
    UNION ALL SELECT 'active', login_date, account_idx, NULL FROM daily_unique_login WHERE login_date = login_date::DATE
    UNION ALL SELECT 'purchase', log_time, account_idx, real_price FROM purchase_cash_log
    UNION ALL SELECT 'login', log_time, account_idx, NULL FROM login_log
    UNION ALL SELECT 'logout', log_time, account_idx, play_time_sec FROM logout_log
), placed AS (
    SELECT kind, event_time::DATE AS created_date, account_idx, amount,
        coalesce(region, 0) AS region, coalesce(store, 0) AS store
    FROM activity LEFT JOIN codes USING (account_idx)
    WHERE event_time IS NOT NULL
)
SELECT
    created_date,
    coalesce(region, -1) AS location,
    coalesce(store, -1) AS app_store,
    count(*) FILTER (kind = 'signup') AS signups,
    count(DISTINCT [account_idx]) FILTER (kind = 'active') AS active_users,
    count(DISTINCT [account_idx]) FILTER (kind = 'purchase') AS paying_users,
    coalesce(sum(amount) FILTER (kind = 'purchase'), 0)::BIGINT AS revenue,
    count(*) FILTER (kind = 'login') AS sessions,
    coalesce(sum(amount) FILTER (kind = 'logout'), 0)::BIGINT AS play_seconds
FROM placed
GROUP BY created_date, CUBE (region, store)
