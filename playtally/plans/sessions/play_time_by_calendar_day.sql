WITH played AS (
    SELECT account_idx, date_trunc('second', log_time) AS ended, ended - to_seconds(play_time_sec) AS began
    FROM logout_log
    WHERE log_time IS NOT NULL AND play_time_sec BETWEEN 1 AND 604800
), pieces AS (
    SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS day FROM played
)
SELECT
    day::DATE AS created_date,
    sum(date_diff('second', greatest(began, day), least(ended, day + INTERVAL 1 DAY)))::BIGINT AS play_seconds,
    count(*) AS sessions,
    count(DISTINCT [account_idx]) AS players
FROM pieces
GROUP BY day
