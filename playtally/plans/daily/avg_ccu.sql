WITH dated AS (SELECT *, ccu_time::DATE AS day FROM ccu_log)
SELECT
    created_date,
    (SELECT coalesce(sum(ccu_count) // nullif(count(ccu_count), 0), 0)::BIGINT
     FROM dated WHERE day = created_date) AS avg_ccu
FROM (${spanned_dates})
