WITH series (metric, created_date, metric_value) AS (
    SELECT 'signups', * FROM (${daily_signups})
    UNION ALL SELECT 'sessions', * FROM (${daily_sessions})
    UNION ALL SELECT 'revenue', * FROM (${daily_revenue})
    UNION ALL SELECT 'play_seconds', * FROM (${daily_play_seconds})
), compared AS (
    SELECT
        *,
        metric_value - lag(metric_value, 7) OVER (PARTITION BY metric ORDER BY created_date) AS week_change,
        CASE WHEN count(*) OVER past = 28 THEN avg(metric_value) OVER past END AS baseline,
        CASE WHEN count(DISTINCT metric_value) OVER past > 1 THEN stddev_samp(metric_value) OVER past END AS deviation
    FROM series
    WINDOW past AS (PARTITION BY metric ORDER BY created_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT
    * EXCLUDE (deviation),
    (metric_value - baseline) / deviation AS z_score,
    coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM compared
