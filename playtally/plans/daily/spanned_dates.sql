-- Every date from the first to the last `day` of the relation `dated`.
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS created_date FROM dated
