SELECT
    batch_id,
    concat_ws(
        ',',
        CASE WHEN count(*) > least(count(created_date), count(type), count(location), count(app_store))
            THEN 'null_key' END,
        CASE WHEN count(*) > count(DISTINCT (created_date, type, location, app_store)) THEN 'repeated_key' END
    ) AS reason
FROM staged_stat
GROUP BY batch_id
HAVING reason <> ''
