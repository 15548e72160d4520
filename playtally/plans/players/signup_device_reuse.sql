WITH uses AS (
    SELECT
        *,
        log_time::DATE AS created_date,
        min(log_time::DATE) OVER (PARTITION BY device_key) AS first_date,
        first_value(account_idx) OVER (PARTITION BY device_key ORDER BY log_time, account_idx) AS first_account
    FROM signup_log
    WHERE log_time IS NOT NULL AND account_idx IS NOT NULL AND device_key NOT IN ('', repeat('0', 32))
)
SELECT
    created_date,
    count(DISTINCT device_key) AS devices,
    count(DISTINCT device_key) FILTER (created_date = first_date) AS new_devices,
    count(DISTINCT account_idx) AS accounts,
    count(DISTINCT account_idx) FILTER (account_idx <> first_account) AS extra_accounts
FROM uses
GROUP BY created_date
