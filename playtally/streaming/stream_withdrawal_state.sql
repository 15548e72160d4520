SELECT
    account_idx,
    first(log_type ORDER BY log_time DESC, log_type) = 1 AS is_closed,
    max(log_time) AS last_event_time,
    count(*) FILTER (log_type = 1) AS closures,
    count(*) FILTER (log_type = 0) AS cancellations
FROM (${closure_events})
GROUP BY account_idx
