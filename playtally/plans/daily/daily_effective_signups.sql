WITH dated AS (SELECT *, create_time::DATE AS day FROM effective_signup)
SELECT
    created_date,
    (SELECT count(*) FROM dated WHERE day = created_date) AS daily_effective_signups
FROM (${spanned_dates})
