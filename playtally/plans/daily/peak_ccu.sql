WITH dated AS (SELECT *, ccu_time::DATE AS day FROM ccu_log)
SELECT
    created_date,
    (SELECT coalesce(max(ccu_count), 0)::BIGINT FROM dated WHERE day = created_date) AS peak_ccu
FROM (${spanned_dates})
