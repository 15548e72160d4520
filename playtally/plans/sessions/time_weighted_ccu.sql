WITH samples AS (
    SELECT date_trunc('second', ccu_time) AS began, max(ccu_count) AS users
    FROM ccu_log
    WHERE ccu_time IS NOT NULL AND ccu_count >= 0
    GROUP BY began
), held AS (
    SELECT *, least(lead(began) OVER (ORDER BY began), began + INTERVAL 1800 SECOND) AS ended FROM samples
), pieces AS (
    SELECT day, users, date_diff('second', greatest(began, day), least(ended, day + INTERVAL 1 DAY)) AS duration
    FROM (SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS day FROM held)
)
SELECT
    day::DATE AS created_date,
    sum(duration)::BIGINT AS covered_seconds,
    sum(duration * users)::BIGINT AS user_seconds,
    user_seconds / covered_seconds AS weighted_ccu
FROM pieces
GROUP BY day
