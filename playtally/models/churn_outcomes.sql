SELECT account_idx, NOT bool_or(log_time >= '2024-03-18') AS churned
FROM login_log
WHERE account_idx IS NOT NULL AND log_time >= '2024-03-04' AND log_time < '2024-04-01'
GROUP BY account_idx
HAVING bool_or(log_time < '2024-03-18')
