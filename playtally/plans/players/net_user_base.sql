WITH events AS (${closure_events}), dated AS (
    SELECT log_time::DATE AS day FROM signup_log WHERE account_idx IS NOT NULL
    UNION ALL SELECT log_time::DATE FROM events
), day_ends AS (
    SELECT account_idx, log_time::DATE AS day, first(log_type ORDER BY log_time DESC, log_type) AS latest_code
    FROM events GROUP BY ALL
), members AS (
    SELECT created_date, account_idx FROM (${spanned_dates}) LEFT JOIN (${first_signups}) ON cohort_date <= created_date
)
SELECT
    created_date,
    count(members.account_idx) AS registered,
    count(*) FILTER (latest_code = 1) AS closed_accounts,
    registered - closed_accounts AS open_accounts
FROM members ASOF LEFT JOIN day_ends ON members.account_idx = day_ends.account_idx AND created_date >= day
GROUP BY created_date
