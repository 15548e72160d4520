SELECT
    account_idx,
    signup_time,
    count(*) AS purchases,
    coalesce(sum(real_price), 0)::BIGINT AS revenue,
    min(log_time) AS first_purchase_time
FROM (SELECT DISTINCT account_idx, log_time AS signup_time FROM signup_log) JOIN purchase_cash_log USING (account_idx)
WHERE log_time >= signup_time AND log_time < signup_time + INTERVAL 24 HOUR
GROUP BY ALL
