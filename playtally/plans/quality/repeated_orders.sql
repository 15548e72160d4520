WITH numbered AS (
    SELECT
        *,
        coalesce(real_price, 0) AS price,
        row_number() OVER (PARTITION BY order_key ORDER BY log_time NULLS LAST, coalesce(real_price, 0) DESC) AS copy_no
    FROM purchase_cash_log
    WHERE order_key <> ''
)
SELECT
    order_key,
    count(*) AS row_count,
    count(DISTINCT account_idx) AS accounts,
    min(log_time) AS first_time,
    max(log_time) AS last_time,
    (sum(price) FILTER (copy_no > 1))::BIGINT AS excess_revenue
FROM numbered
GROUP BY order_key
HAVING count(*) > 1
