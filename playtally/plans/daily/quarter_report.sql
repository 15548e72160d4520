-- The midnight reports of the first quarter of 2024.
SELECT * FROM (${backfill_report}) WHERE created_date <= DATE '2024-03-31'
