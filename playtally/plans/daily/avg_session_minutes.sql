WITH dated AS (
    SELECT log_time::DATE AS day FROM login_log UNION ALL SELECT log_time::DATE FROM logout_log
), parts AS (
    SELECT
        created_date,
        (SELECT sum(play_time_sec) FROM logout_log WHERE log_time::DATE = created_date) AS n,
        60 * (SELECT count(*) FROM login_log WHERE log_time::DATE = created_date) AS d
    FROM (${spanned_dates})
)
SELECT created_date, (${ratio_text}) AS avg_session_minutes FROM parts
