SELECT
    date_trunc('hour', log_time) AS hour_start,
    count(*) AS purchases,
    count(DISTINCT [account_idx]) AS paying_users,
    coalesce(sum(real_price), 0)::BIGINT AS revenue
FROM (SELECT DISTINCT log_time, account_idx, real_price, order_key FROM purchase_cash_log WHERE log_time IS NOT NULL)
GROUP BY hour_start
