WITH runs AS (SELECT TIMESTAMP '2024-03-01 06:00:00' AS run_time)
SELECT * FROM (${report_rows})
