SELECT account_idx, coalesce(first_payment < '2024-04-01', false) AS converted
FROM (${churn_outcomes})
LEFT JOIN (
    SELECT account_idx, min(log_time) AS first_payment FROM purchase_cash_log WHERE real_price > 0 GROUP BY account_idx
) USING (account_idx)
WHERE first_payment IS NULL OR first_payment >= '2024-03-18'
