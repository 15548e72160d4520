WITH dated AS (
    SELECT DISTINCT [account_idx] AS account, login_date::DATE AS day
    FROM daily_unique_login
    WHERE login_date = login_date::DATE
)
SELECT
    created_date,
    count(DISTINCT account) FILTER (day = created_date) AS dau,
    count(DISTINCT account) FILTER (day > created_date - 7) AS wau,
    count(DISTINCT account) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM (${spanned_dates}) LEFT JOIN dated ON day BETWEEN created_date - 29 AND created_date
GROUP BY created_date
