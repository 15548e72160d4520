WITH dated AS (SELECT *, ccu_time::DATE AS day FROM ccu_log)
SELECT
    created_date,
    coalesce(
        (SELECT ccu_time FROM dated WHERE day = created_date AND ccu_count IS NOT NULL
         ORDER BY ccu_count DESC, ccu_time DESC LIMIT 1),
        created_date::TIMESTAMP
    ) AS peak_ccu_time
FROM (${spanned_dates})
