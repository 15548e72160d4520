SELECT
    log_name,
    coalesce(event_time::DATE::VARCHAR, 'quarantine') AS destination,
    count(*) AS row_count,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM (${log_times})
GROUP BY ALL
