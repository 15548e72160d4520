WITH purchases AS (
    SELECT *, log_time::DATE AS created_date, min(log_time::DATE) OVER (PARTITION BY account_idx) AS first_date
    FROM purchase_cash_log
    WHERE log_time IS NOT NULL
), paying AS (
    SELECT
        created_date,
        count(DISTINCT [account_idx]) AS payers,
        count(DISTINCT account_idx) FILTER (created_date = first_date) AS new_payers,
        sum(real_price)::BIGINT AS earned
    FROM purchases
    GROUP BY created_date
), active AS (
    SELECT login_date::DATE AS created_date, count(DISTINCT [account_idx]) AS users
    FROM daily_unique_login
    WHERE login_date = login_date::DATE
    GROUP BY created_date
)
SELECT
    created_date,
    coalesce(users, 0) AS active_users,
    coalesce(payers, 0) AS paying_users,
    coalesce(new_payers, 0) AS first_time_payers,
    coalesce(earned, 0) AS revenue,
    revenue / users AS revenue_per_active,
    revenue / payers AS revenue_per_payer,
    paying_users / users AS paying_share
FROM paying FULL JOIN active USING (created_date)
