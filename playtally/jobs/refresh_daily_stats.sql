WITH fresh AS (${daily_report})
SELECT * FROM (${merged_stats})
