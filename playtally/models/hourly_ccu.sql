SELECT hour_start, avg(ccu_count) AS actual_ccu
FROM range(TIMESTAMP '2024-03-25', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR) AS hours (hour_start)
LEFT JOIN ccu_log ON date_trunc('hour', ccu_time) = hour_start AND ccu_count >= 0
GROUP BY hour_start
