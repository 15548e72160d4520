WITH members AS (${first_signups}), purchases AS (
    SELECT account_idx, log_time::DATE AS day, real_price FROM purchase_cash_log
    WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
), ages AS (
    SELECT
        cohort_date,
        cohort_size,
        unnest(generate_series(
            greatest((SELECT min(day) FROM purchases) - cohort_date, 0), (SELECT max(day) FROM purchases) - cohort_date
        ))::INTEGER AS age_days
    FROM (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY cohort_date)
), spent AS (
    SELECT cohort_date, account_idx, day - cohort_date AS age, real_price
    FROM members JOIN purchases USING (account_idx)
    WHERE day >= cohort_date
)
SELECT
    ages.cohort_date,
    age_days,
    cohort_size,
    coalesce(sum(real_price) FILTER (age = age_days), 0)::BIGINT AS revenue,
    coalesce(sum(real_price), 0)::BIGINT AS cumulative_revenue,
    count(DISTINCT account_idx) AS cumulative_payers,
    cumulative_revenue / cohort_size AS revenue_per_account
FROM ages LEFT JOIN spent ON spent.cohort_date = ages.cohort_date AND age <= age_days
GROUP BY ages.cohort_date, age_days, cohort_size
