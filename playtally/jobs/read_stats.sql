SELECT * FROM game_stat WHERE created_date IN (DATE '2024-02-28', DATE '2024-02-29', DATE '2024-04-01')
