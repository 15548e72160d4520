WITH changes AS (
    SELECT * FROM (${closure_events})
    QUALIFY log_type <> lag(log_type, 1, 0) OVER (PARTITION BY account_idx ORDER BY log_time, log_type DESC)
), periods AS (
    SELECT
        account_idx,
        (sum(log_type) OVER history)::INTEGER AS period_no,
        log_time AS closed_time,
        lead(log_time) OVER history AS reopened_time
    FROM changes
    WINDOW history AS (PARTITION BY account_idx ORDER BY log_time, log_type DESC)
    QUALIFY log_type = 1
)
SELECT *, (
    SELECT count(*) FROM login_log AS logins
    WHERE logins.account_idx = periods.account_idx
        AND log_time > closed_time AND log_time < coalesce(reopened_time, 'infinity')
) AS logins_while_closed
FROM periods
