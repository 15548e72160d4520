WITH cells AS (
    SELECT (n // 24 + 1)::INTEGER AS day_of_week, (n % 24)::INTEGER AS hour_of_day FROM range(168) AS hours (n)
), activity (event_time, login, price, users) AS (
    SELECT log_time, 1, NULL, NULL FROM login_log
    UNION ALL SELECT log_time, NULL, real_price, NULL FROM purchase_cash_log
    UNION ALL SELECT ccu_time, NULL, NULL, ccu_count FROM ccu_log
)
SELECT
    day_of_week,
    hour_of_day,
    count(login) AS sessions,
    coalesce(sum(price), 0)::BIGINT AS revenue,
    coalesce(sum(users) // nullif(count(users), 0), 0)::BIGINT AS avg_ccu,
    coalesce(max(users), 0)::BIGINT AS peak_ccu
FROM cells LEFT JOIN activity ON isodow(event_time) = day_of_week AND hour(event_time) = hour_of_day
GROUP BY ALL
