WITH played AS (
    SELECT log_time - to_seconds(play_time_sec) AS began, log_time AS ended
    FROM logout_log
    WHERE log_time IS NOT NULL AND play_time_sec BETWEEN 1 AND 604800
), steps (moment, step, is_candidate) AS (
    SELECT began, 1, true FROM played
    UNION ALL SELECT ended, -1, false FROM played
    UNION ALL SELECT DISTINCT unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)), 0, true FROM played
), levels AS (
    SELECT moment, sum(step) OVER (ORDER BY moment) AS online FROM steps QUALIFY is_candidate
)
SELECT
    moment::DATE AS created_date,
    max(online)::BIGINT AS peak_sessions,
    last(moment ORDER BY online, moment) AS peak_time
FROM levels
GROUP BY created_date
