SELECT
    account_idx,
    coalesce(sum(real_price) FILTER (real_price > 0 AND log_time::DATE - cohort_date BETWEEN 7 AND 29), 0)::BIGINT
        AS actual_revenue
FROM (${first_signups}) LEFT JOIN purchase_cash_log USING (account_idx)
WHERE cohort_date BETWEEN '2024-02-01' AND '2024-03-02'
GROUP BY account_idx
