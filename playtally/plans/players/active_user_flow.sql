WITH seen AS (${active_days}), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY created_date) AS snapshot_no FROM seen
), linked AS (
    SELECT *, lag(snapshot_no) OVER history AS previous_no, lead(snapshot_no) OVER history AS next_no
    FROM numbered
    WINDOW history AS (PARTITION BY account_idx ORDER BY snapshot_no)
)
SELECT
    created_date,
    count(*) FILTER (previous_no IS NULL) AS first_seen,
    count(*) FILTER (previous_no = snapshot_no - 1) AS continuing,
    count(*) FILTER (previous_no < snapshot_no - 1) AS returned,
    lag(count(*) FILTER (next_no IS DISTINCT FROM snapshot_no + 1), 1, 0) OVER (ORDER BY created_date) AS lapsed
FROM linked
GROUP BY created_date
