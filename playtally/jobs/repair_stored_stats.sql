WITH located AS (
    SELECT * REPLACE (if(type = 5 AND location IS NULL, -1, location) AS location) FROM game_stat
)
SELECT *, count(*) OVER (PARTITION BY created_date, type, location, app_store) AS copies
FROM located
WHERE created_date IS NOT NULL AND location IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY created_date, type, location, app_store
    ORDER BY refresh_time DESC, value_int DESC NULLS LAST, value_bigint DESC NULLS LAST,
        value_nvarchar DESC NULLS LAST, value_date DESC NULLS LAST
) = 1
