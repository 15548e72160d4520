SELECT
    created_date,
    type,
    count(stored.type) AS stored_rows,
    CASE
        WHEN count(stored.type) = 0 THEN 'missing'
        WHEN count(stored.type) > 1 THEN 'repeated'
        WHEN bool_and(
            stored.value_int IS NOT DISTINCT FROM expected.value_int
            AND stored.value_bigint IS NOT DISTINCT FROM expected.value_bigint
            AND stored.value_nvarchar IS NOT DISTINCT FROM expected.value_nvarchar
            AND stored.value_date IS NOT DISTINCT FROM expected.value_date
        ) THEN 'equal'
        ELSE 'differs'
    END AS status,
    CASE WHEN count(stored.type) = 1 THEN
        max(if(type IN (5, 12), stored.value_bigint - expected.value_bigint, stored.value_int - expected.value_int))
    END AS difference
FROM (${quarter_report}) AS expected LEFT JOIN (${overall_stats}) AS stored USING (created_date, type)
GROUP BY created_date, type
