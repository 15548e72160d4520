WITH seen AS (${active_days}), marked AS (
    SELECT *, lag(created_date) OVER (PARTITION BY account_idx ORDER BY created_date) AS previous_date FROM seen
), started AS (
    SELECT *, max(created_date) FILTER (previous_date IS DISTINCT FROM created_date - 1)
        OVER (PARTITION BY account_idx ORDER BY created_date) AS first_date
    FROM marked
), runs AS (
    SELECT account_idx, first_date, count(*) AS length, max(created_date) AS last_date FROM started GROUP BY ALL
)
SELECT
    account_idx,
    sum(length)::INTEGER AS active_days,
    count(*)::INTEGER AS streaks,
    max(length)::INTEGER AS longest_days,
    last(first_date ORDER BY length, first_date) AS longest_start,
    coalesce(max(length) FILTER (last_date = (SELECT max(created_date) FROM seen)), 0)::INTEGER AS current_days
FROM runs
GROUP BY account_idx
