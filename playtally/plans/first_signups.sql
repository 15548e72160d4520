-- Each account's earliest signup.
SELECT account_idx, min(log_time) AS signup_time, min(log_time)::DATE AS cohort_date
FROM signup_log
WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
GROUP BY account_idx
