WITH dated AS (
    SELECT log_time::DATE AS day FROM login_log UNION ALL SELECT login_date::DATE FROM daily_unique_login
), parts AS (
    SELECT
        created_date,
        (SELECT count(*) FROM login_log WHERE log_time::DATE = created_date) AS n,
        (SELECT count(DISTINCT [account_idx]) FROM daily_unique_login WHERE login_date = created_date::TIMESTAMP) AS d
    FROM (${spanned_dates})
)
SELECT created_date, (${ratio_text}) AS sessions_per_user FROM parts
