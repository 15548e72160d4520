WITH logins AS (
    SELECT account_idx, log_time::DATE AS day FROM login_log WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
), players AS (
    SELECT
        max(day) - cohort_date AS lifetime,
        greatest((SELECT min(day) FROM logins) - cohort_date, 0) AS entry_age,
        max(day) <= (SELECT max(day) FROM logins) - 14 AS has_churned
    FROM (${first_signups}) JOIN logins USING (account_idx)
    GROUP BY account_idx, cohort_date
    HAVING lifetime >= 0
), ages AS (
    SELECT
        age_days,
        count(*) AS at_risk,
        count(*) FILTER (lifetime = age_days AND has_churned) AS churned,
        count(*) FILTER (lifetime = age_days AND NOT has_churned) AS censored
    FROM (SELECT DISTINCT lifetime::INTEGER AS age_days FROM players)
    JOIN players ON age_days BETWEEN entry_age AND lifetime
    GROUP BY age_days
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY age_days) AS survival FROM ages
