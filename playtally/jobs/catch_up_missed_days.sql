WITH complete AS (
    SELECT created_date FROM (${overall_stats}) GROUP BY created_date HAVING count(DISTINCT type) = 16
)
SELECT
    report.*,
    if(
        EXISTS (
            SELECT 1 FROM game_stat AS stored
            WHERE stored.created_date = report.created_date AND stored.type = report.type
                AND stored.location = -1 AND stored.app_store = -1
        ),
        'updated',
        'inserted'
    ) AS action
FROM (${quarter_report}) AS report ANTI JOIN complete USING (created_date)
