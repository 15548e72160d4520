WITH login_days AS (
    SELECT account_idx, count(*) AS logins, count(DISTINCT hour(log_time)) AS clock_hours
    FROM login_log WHERE log_time IS NOT NULL GROUP BY account_idx, log_time::DATE
), logout_days AS (
    SELECT
        account_idx,
        log_time::DATE AS day,
        count(*) AS sessions,
        sum(play_time_sec) FILTER (play_time_sec BETWEEN 1 AND 604800) AS played,
        count(*) FILTER (play_time_sec NOT BETWEEN 0 AND 604800) AS impossible
    FROM logout_log WHERE log_time IS NOT NULL GROUP BY ALL
), logout_months AS (
    SELECT
        account_idx,
        count(*) FILTER (played > 86400) AS overfull,
        greatest(count(*), 10) AS play_days,
        sum(impossible) AS impossible,
        greatest(sum(sessions), 20) AS sessions
    FROM logout_days GROUP BY account_idx, date_trunc('month', day)
), uses AS (
    SELECT
        account_idx,
        period,
        CASE WHEN device_key NOT IN ('', repeat('0', 32)) THEN count(account_idx) OVER (PARTITION BY device_key, period)
        END AS crowd
    FROM (
        SELECT account_idx, device_key, date_trunc('month', log_time) AS period FROM signup_log
        UNION SELECT account_idx, device_key, date_trunc('month', log_time) FROM login_log
    )
), device_months AS (
    SELECT account_idx, nullif(count(crowd) FILTER (period IS NOT NULL), 0) AS devices, max(crowd) AS crowd
    FROM uses GROUP BY account_idx, period
), purchases AS (
    SELECT *, first_value(account_idx) OVER (PARTITION BY order_key ORDER BY log_time, account_idx) AS first_account
    FROM purchase_cash_log WHERE account_idx IS NOT NULL AND log_time IS NOT NULL
), claims AS (
    SELECT account_idx, min(log_time) AS log_time, bool_or(first_account <> account_idx) AS is_borrowed
    FROM purchases WHERE order_key <> '' GROUP BY account_idx, order_key
), order_months AS (
    SELECT account_idx, count(*) FILTER (is_borrowed) AS borrowed, greatest(count(*), 4) AS orders
    FROM claims GROUP BY account_idx, date_trunc('month', log_time)
), purchase_months AS (
    SELECT
        account_idx,
        count(*) FILTER (real_price < 0) AS refunds,
        greatest(count(*), 10) AS payments,
        max(real_price) AS price
    FROM purchases GROUP BY account_idx, date_trunc('month', log_time)
), facts AS (
    SELECT * FROM login_days
    UNION ALL BY NAME SELECT * FROM logout_months
    UNION ALL BY NAME SELECT * FROM device_months
    UNION ALL BY NAME SELECT * FROM order_months
    UNION ALL BY NAME SELECT * FROM purchase_months
), signals AS (
    SELECT
        account_idx,
        coalesce(max(logins), 0) AS most_logins_in_a_day,
        coalesce(max(clock_hours), 0) AS most_hours_in_a_day,
        coalesce(sum(overfull) / sum(play_days), 0) AS overfull_day_share,
        coalesce(sum(impossible) / sum(sessions), 0) AS impossible_length_share,
        coalesce(avg(devices), 0) AS devices_per_month,
        coalesce(max(crowd), 0) AS most_accounts_on_a_device,
        coalesce(sum(borrowed) / sum(orders), 0) AS borrowed_order_share,
        coalesce(sum(refunds) / sum(payments), 0) AS refund_share,
        coalesce(
            greatest(max(price), 0)
            / (SELECT list(real_price ORDER BY real_price)[(count(*) + 1) // 2] FROM purchases WHERE real_price > 0),
            0
        ) AS largest_price_in_medians
    FROM facts
    WHERE account_idx IS NOT NULL
    GROUP BY account_idx
), weighed AS (
    SELECT *, [
        {'name': 'most_logins_in_a_day', 'weight': (most_logins_in_a_day - 12) / 24},
        {'name': 'most_hours_in_a_day', 'weight': (most_hours_in_a_day - 10) / 8},
        {'name': 'overfull_day_share', 'weight': (overfull_day_share - 0.25) / 0.5},
        {'name': 'impossible_length_share', 'weight': (impossible_length_share - 0.25) / 0.5},
        {'name': 'devices_per_month', 'weight': (devices_per_month - 4) / 12},
        {'name': 'most_accounts_on_a_device', 'weight': (most_accounts_on_a_device - 4) / 12},
        {'name': 'borrowed_order_share', 'weight': (borrowed_order_share - 0.25) / 0.5},
        {'name': 'refund_share', 'weight': (refund_share - 0.25) / 0.5},
        {'name': 'largest_price_in_medians', 'weight': (largest_price_in_medians - 100) / 900}
    ] AS evidence
    FROM signals
)
SELECT
    account_idx,
    1 - list_product([1 - least(greatest(piece.weight, 0), 1) FOR piece IN evidence]) AS suspicion_score,
    suspicion_score >= 0.5 AS is_suspicious,
    array_to_string([piece.name FOR piece IN evidence IF piece.weight > 0], ',') AS reasons,
    * EXCLUDE (account_idx, evidence)
FROM weighed
