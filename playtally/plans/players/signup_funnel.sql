WITH members AS (
    SELECT *, (
        SELECT min(create_time) FROM effective_signup AS effective
        WHERE effective.account_idx = signups.account_idx AND create_time >= signup_time
    ) AS effective_time
    FROM (${first_signups}) AS signups
), outcomes AS (
    SELECT
        cohort_date,
        (epoch_us(effective_time) - epoch_us(signup_time)) // 1000000 AS wait,
        EXISTS (
            SELECT 1 FROM purchase_cash_log AS purchases
            WHERE purchases.account_idx = members.account_idx AND log_time >= effective_time
        ) AS has_purchase
    FROM members
)
SELECT
    cohort_date,
    count(*) AS signed_up,
    count(wait) AS became_effective,
    count(*) FILTER (has_purchase) AS purchased,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds
FROM outcomes
GROUP BY cohort_date
