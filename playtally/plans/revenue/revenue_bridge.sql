WITH spending AS (
    SELECT account_idx, date_trunc('week', log_time)::DATE AS week_start, coalesce(sum(real_price), 0) AS spend
    FROM purchase_cash_log
    WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM spending
), week_before AS (
    SELECT account_idx, week_start + 7 AS week_start, spend AS earlier FROM spending
), first_weeks AS (
    SELECT account_idx, min(week_start) AS first_week FROM spending GROUP BY account_idx
), compared AS (
    FROM spending FULL JOIN week_before USING (account_idx, week_start) JOIN first_weeks USING (account_idx)
)
SELECT
    week_start,
    coalesce(sum(earlier), 0)::BIGINT AS previous_revenue,
    coalesce(sum(spend) FILTER (week_start = first_week), 0)::BIGINT AS new_revenue,
    coalesce(sum(spend) FILTER (week_start > first_week AND earlier IS NULL), 0)::BIGINT AS returned_revenue,
    coalesce(sum(spend - earlier) FILTER (spend > earlier), 0)::BIGINT AS expansion,
    coalesce(sum(earlier - spend) FILTER (spend < earlier), 0)::BIGINT AS contraction,
    coalesce(sum(earlier) FILTER (spend IS NULL), 0)::BIGINT AS lapsed_revenue,
    coalesce(sum(spend), 0)::BIGINT AS revenue
FROM weeks LEFT JOIN compared USING (week_start)
GROUP BY week_start
