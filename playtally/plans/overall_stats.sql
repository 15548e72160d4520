-- The stored rows that cover all locations and app stores.
SELECT * FROM game_stat
WHERE type BETWEEN 1 AND 16 AND app_store = -1 AND (location = -1 OR (type = 5 AND location IS NULL))
