WITH placed AS (
    SELECT ccu_time, ccu_count,
        time_bucket(INTERVAL 15 MINUTE, ccu_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ccu_log
    WHERE ccu_time IS NOT NULL AND ccu_count IS NOT NULL
)
SELECT
    window_start,
    count(*) AS samples,
    (sum(ccu_count) // count(*))::BIGINT AS avg_ccu,
    max(ccu_count)::BIGINT AS peak_ccu,
    last(ccu_time ORDER BY ccu_count, ccu_time) AS peak_ccu_time
FROM placed
GROUP BY window_start
