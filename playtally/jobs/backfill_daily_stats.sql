WITH fresh AS (${backfill_report})
SELECT * FROM (${merged_stats})
