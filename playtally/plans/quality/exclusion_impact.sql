WITH dated AS (SELECT event_time::DATE AS day FROM (${log_times})),
signups AS (FROM signup_log ANTI JOIN excluded_account USING (account_idx)),
effective AS (FROM effective_signup ANTI JOIN excluded_account USING (account_idx)),
logins AS (FROM login_log ANTI JOIN excluded_account USING (account_idx)),
logouts AS (FROM logout_log ANTI JOIN excluded_account USING (account_idx)),
snapshots AS (FROM daily_unique_login ANTI JOIN excluded_account USING (account_idx)),
payments AS (FROM purchase_cash_log ANTI JOIN excluded_account USING (account_idx)),
withdrawals AS (FROM withdrawal_log ANTI JOIN excluded_account USING (account_idx)),
rest AS (
    -- The report reads the remaining rows under the names of the raw logs.
    WITH signup_log AS (FROM signups),
    effective_signup AS (FROM effective),
    login_log AS (FROM logins),
    logout_log AS (FROM logouts),
    daily_unique_login AS (FROM snapshots),
    purchase_cash_log AS (FROM payments),
    withdrawal_log AS (FROM withdrawals)
    SELECT * FROM (${spanned_report})
)
SELECT
    created_date,
    type,
    nullif(concat(whole.value_int, whole.value_bigint, whole.value_nvarchar, whole.value_date), '') AS all_accounts,
    nullif(concat(rest.value_int, rest.value_bigint, rest.value_nvarchar, rest.value_date), '') AS without_excluded
FROM rest JOIN (${spanned_report}) AS whole USING (created_date, type)
