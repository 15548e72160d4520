WITH dated AS (SELECT *, log_time::DATE AS day FROM purchase_cash_log)
SELECT
    created_date,
    (SELECT coalesce(sum(real_price), 0)::BIGINT FROM dated WHERE day = created_date) AS daily_revenue
FROM (${spanned_dates})
