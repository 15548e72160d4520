WITH dated AS (SELECT *, log_time::DATE AS day FROM logout_log)
SELECT
    created_date,
    (SELECT coalesce(sum(play_time_sec), 0)::BIGINT FROM dated WHERE day = created_date) AS daily_play_seconds
FROM (${spanned_dates})
