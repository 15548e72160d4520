WITH logged AS (
    SELECT DISTINCT account_idx, log_time::DATE AS created_date
    FROM login_log
    WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
)
SELECT
    created_date,
    count(*) FILTER (listed.account_idx = logged.account_idx) AS in_both,
    count(*) FILTER (logged.account_idx IS NULL) AS snapshot_only,
    count(*) FILTER (listed.account_idx IS NULL) AS login_only
FROM (${active_days}) AS listed FULL JOIN logged USING (account_idx, created_date)
GROUP BY created_date
