-- game_stat after an upsert of the relation `fresh` on 2024-04-15.
SELECT stored.* FROM game_stat AS stored ANTI JOIN fresh USING (created_date, type, location, app_store)
UNION ALL BY NAME
SELECT fresh.*, TIMESTAMP '2024-04-15 06:00:00' AS refresh_time
FROM fresh LEFT JOIN game_stat USING (created_date, type, location, app_store)
