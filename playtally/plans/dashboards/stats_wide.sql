WITH located AS (
    SELECT * REPLACE (if(type = 5 AND location IS NULL, -1, location) AS location) FROM game_stat
), latest AS (
    SELECT * FROM located
    WHERE created_date IS NOT NULL AND location IS NOT NULL AND type BETWEEN 1 AND 16
    QUALIFY refresh_time = max(refresh_time) OVER (PARTITION BY created_date, type, location, app_store)
)
SELECT
    created_date,
    location,
    app_store,
    max(value_int) FILTER (type = 1) AS total_users,
    max(value_int) FILTER (type = 2) AS daily_signups,
    max(value_int) FILTER (type = 3) AS daily_active_users,
    max(value_int) FILTER (type = 4) AS daily_paying_users,
    max(value_bigint) FILTER (type = 5) AS daily_revenue,
    max(value_int) FILTER (type = 6) AS avg_ccu,
    max(value_int) FILTER (type = 7) AS peak_ccu,
    max(value_date) FILTER (type = 8) AS peak_ccu_time,
    max(value_int) FILTER (type = 9) AS daily_withdrawals,
    max(value_int) FILTER (type = 10) AS daily_withdrawal_cancellations,
    max(value_int) FILTER (type = 11) AS daily_signup_devices,
    max(value_bigint) FILTER (type = 12) AS daily_play_seconds,
    max(value_nvarchar) FILTER (type = 13) AS sessions_per_user,
    max(value_nvarchar) FILTER (type = 14) AS avg_session_minutes,
    max(value_int) FILTER (type = 15) AS daily_effective_signups,
    max(value_int) FILTER (type = 16) AS daily_sessions
FROM latest
GROUP BY ALL
