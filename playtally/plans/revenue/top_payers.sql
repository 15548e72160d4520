WITH payers AS (
    SELECT date_trunc('month', log_time)::DATE AS month_start, account_idx,
        sum(real_price)::BIGINT AS revenue, count(*) AS purchases
    FROM purchase_cash_log
    WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT
    month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, account_idx))::INTEGER AS payer_rank,
    account_idx,
    revenue,
    purchases,
    revenue / sum(revenue) OVER (PARTITION BY month_start) AS revenue_share
FROM payers
QUALIFY payer_rank <= 100
