-- The midnight reports of every date from the first to the last `day` of the relation `dated`.
WITH runs AS (SELECT created_date + INTERVAL 1 DAY AS run_time FROM (${spanned_dates}))
SELECT * FROM (${report_rows})
