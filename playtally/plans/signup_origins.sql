-- The date and codes of each account's earliest signup. Null and negative codes read as 0.
SELECT
    account_idx,
    log_time::DATE AS cohort_date,
    if(location >= 0, location, 0) AS region,
    if(app_store >= 0, app_store, 0) AS store
FROM signup_log
WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_idx ORDER BY log_time, region, store) = 1
