WITH arrivals AS (
    SELECT DISTINCT log_name, event_time::DATE AS arrived_for
    FROM (${log_times})
    WHERE load_time >= TIMESTAMP '2024-03-01 06:00:00'
)
SELECT
    *,
    if(
        created_date >= DATE '2024-03-01' OR EXISTS (
            SELECT 1 FROM arrivals
            WHERE arrived_for = created_date OR (log_name = 'signup_log' AND arrived_for < created_date)
        ),
        TIMESTAMP '2024-04-15 06:00:00',
        TIMESTAMP '2024-03-01 06:00:00'
    ) AS refresh_time
FROM (${quarter_report})
