WITH dated AS (SELECT *, log_time::DATE AS day FROM purchase_cash_log)
SELECT
    created_date,
    (SELECT count(DISTINCT [account_idx]) FROM dated WHERE day = created_date) AS daily_paying_users
FROM (${spanned_dates})
