-- The sixteen statistics rows reported by each `run_time` of the relation `runs`.
WITH days AS (
    SELECT run_time, run_time::DATE - 1 AS day FROM runs
), figures AS (
    SELECT
        day,
        (SELECT count(*) FROM signup_log WHERE log_time::DATE <= day) AS total_users,
        (SELECT count(*) FROM signup_log WHERE log_time::DATE = day) AS signups,
        (SELECT count(DISTINCT [device_key]) FROM signup_log WHERE log_time::DATE = day) AS devices,
        (SELECT count(*) FROM effective_signup WHERE create_time::DATE = day) AS effective,
        (SELECT count(DISTINCT [account_idx]) FROM daily_unique_login WHERE login_date = day::TIMESTAMP) AS active,
        (SELECT count(DISTINCT [account_idx]) FROM purchase_cash_log WHERE log_time::DATE = day) AS payers,
        (SELECT sum(real_price) FROM purchase_cash_log WHERE log_time::DATE = day) AS revenue,
        (SELECT sum(ccu_count) // nullif(count(ccu_count), 0) FROM ccu_log WHERE ccu_time::DATE = day) AS mean_ccu,
        (SELECT max({'users': ccu_count, 'moment': ccu_time}) FROM ccu_log
         WHERE ccu_time::DATE = day AND ccu_count IS NOT NULL) AS peak,
        (SELECT count(*) FROM withdrawal_log
         WHERE log_type = 1 AND log_time::DATE >= day AND log_time < run_time) AS closures,
        (SELECT count(*) FROM withdrawal_log
         WHERE log_type = 0 AND log_time::DATE >= day AND log_time < run_time) AS cancellations,
        (SELECT count(*) FROM login_log WHERE log_time::DATE = day) AS logins,
        (SELECT sum(play_time_sec) FROM logout_log WHERE log_time::DATE = day) AS played
    FROM days
), typed AS (
    SELECT *, if(type = 13, logins, played) AS n, if(type = 13, active, 60 * logins) AS d
    FROM (SELECT *, unnest(generate_series(1, 16))::INTEGER AS type FROM figures)
)
SELECT
    day AS created_date,
    type,
    CASE type
        WHEN 1 THEN total_users
        WHEN 2 THEN signups
        WHEN 3 THEN active
        WHEN 4 THEN payers
        WHEN 6 THEN coalesce(mean_ccu, 0)
        WHEN 7 THEN coalesce(peak.users, 0)
        WHEN 9 THEN closures
        WHEN 10 THEN cancellations
        WHEN 11 THEN devices
        WHEN 15 THEN effective
        WHEN 16 THEN logins
    END::BIGINT AS value_int,
    CASE type WHEN 5 THEN coalesce(revenue, 0) WHEN 12 THEN coalesce(played, 0) END::BIGINT AS value_bigint,
    CASE WHEN type IN (13, 14) THEN (${ratio_text}) END AS value_nvarchar,
    CASE type WHEN 8 THEN coalesce(peak.moment, day::TIMESTAMP) END AS value_date,
    -1 AS location,
    -1 AS app_store
FROM typed
