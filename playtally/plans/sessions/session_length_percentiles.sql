WITH days AS (
    SELECT log_time::DATE AS created_date, count(*) AS sessions, list(play_time_sec ORDER BY play_time_sec) AS lengths
    FROM logout_log
    WHERE log_time IS NOT NULL AND play_time_sec >= 0
    GROUP BY created_date
)
SELECT
    created_date,
    sessions,
    lengths[(50 * sessions + 99) // 100] AS p50_seconds,
    lengths[(90 * sessions + 99) // 100] AS p90_seconds,
    lengths[(99 * sessions + 99) // 100] AS p99_seconds,
    lengths[sessions] AS max_seconds
FROM days
