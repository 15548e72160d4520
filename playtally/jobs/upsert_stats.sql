WITH fresh AS (
    SELECT * EXCLUDE (batch_id, row_no)
    FROM staged_stat ANTI JOIN (${rejected_batches}) USING (batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY created_date, type, location, app_store)
)
SELECT * FROM (${merged_stats})
