WITH dated AS (SELECT *, login_date::DATE AS day FROM daily_unique_login)
SELECT
    created_date,
    (SELECT count(DISTINCT [account_idx]) FROM dated WHERE login_date = created_date::TIMESTAMP) AS daily_active_users
FROM (${spanned_dates})
