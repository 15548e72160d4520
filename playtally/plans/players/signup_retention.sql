WITH members AS (${first_signups}), seen AS (${active_days})
SELECT
    cohort_date,
    (snapshots.created_date - cohort_date)::INTEGER AS age_days,
    count(*) AS cohort_size,
    count(seen.account_idx) AS retained,
    retained / cohort_size AS retention
FROM members
JOIN (SELECT DISTINCT created_date FROM seen) AS snapshots ON snapshots.created_date >= cohort_date
LEFT JOIN seen ON seen.account_idx = members.account_idx AND seen.created_date = snapshots.created_date
GROUP BY cohort_date, age_days
