WITH runs AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-04-02', INTERVAL 1 DAY)) + INTERVAL 1 DAY AS run_time
)
SELECT * FROM (${report_rows})
