SELECT
    log_name,
    event_time::DATE AS created_date,
    count(*) AS row_count,
    count(*) FILTER (load_time >= event_time::DATE + INTERVAL 24 HOUR) AS missed_at_midnight,
    count(*) FILTER (load_time >= event_time::DATE + INTERVAL 30 HOUR) AS missed_at_six,
    max(load_time) AS settled_time
FROM (${log_times})
WHERE event_time IS NOT NULL AND load_time IS NOT NULL
GROUP BY ALL
