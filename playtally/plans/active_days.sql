-- Each account and date of the login snapshot, once.
SELECT DISTINCT account_idx, login_date::DATE AS created_date
FROM daily_unique_login
WHERE account_idx IS NOT NULL AND login_date = login_date::DATE
