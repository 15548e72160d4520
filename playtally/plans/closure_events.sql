-- The timed closures and cancellations of known accounts.
SELECT account_idx, log_time, log_type FROM withdrawal_log
WHERE account_idx IS NOT NULL AND log_time IS NOT NULL AND log_type IN (0, 1)
