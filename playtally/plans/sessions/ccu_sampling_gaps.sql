WITH samples AS (
    SELECT ccu_time, max(ccu_count) AS users
    FROM ccu_log
    WHERE ccu_time IS NOT NULL AND ccu_count >= 0
    GROUP BY ccu_time
), pairs AS (
    SELECT *, lead(ccu_time) OVER (ORDER BY ccu_time) AS next_time, lead(users) OVER (ORDER BY ccu_time) AS next_users
    FROM samples
)
SELECT
    ccu_time AS gap_start,
    next_time AS gap_end,
    (epoch_us(next_time) - epoch_us(ccu_time)) // 1000000 AS gap_seconds,
    users AS count_before,
    next_users AS count_after
FROM pairs
WHERE next_time > ccu_time + INTERVAL 30 MINUTE
