WITH active AS (${active_days}),
due AS (
    SELECT account_idx, region, store, age_days, cohort_date + age_days AS created_date
    FROM (SELECT *, unnest([1, 7, 30]) AS age_days FROM (${signup_origins}))
)
SELECT
    coalesce(region, -1) AS location,
    coalesce(store, -1) AS app_store,
    age_days,
    count(*) AS accounts,
    count(active.account_idx) AS retained,
    retained / accounts AS retention
FROM due LEFT JOIN active USING (account_idx, created_date)
WHERE due.created_date IN (SELECT created_date FROM active)
GROUP BY age_days, CUBE (region, store)
