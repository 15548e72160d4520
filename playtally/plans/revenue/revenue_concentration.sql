WITH totals AS (
    SELECT sum(real_price)::BIGINT AS spend FROM purchase_cash_log
    WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
    GROUP BY account_idx
    HAVING spend > 0
), banded AS (
    SELECT spend, ceil(100 * row_number() OVER (ORDER BY spend DESC) / count(*) OVER ())::INTEGER AS percent_band
    FROM totals
)
SELECT
    percent_band,
    count(*) AS payers,
    sum(spend)::BIGINT AS revenue,
    min(spend) AS min_revenue,
    sum(sum(spend)) OVER (ORDER BY percent_band) / sum(sum(spend)) OVER () AS cumulative_share
FROM banded
GROUP BY percent_band
