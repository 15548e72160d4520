WITH RECURSIVE seen AS (
    SELECT account_idx, device_key FROM signup_log WHERE account_idx IS NOT NULL
    UNION SELECT account_idx, device_key FROM login_log WHERE account_idx IS NOT NULL
), links AS (
    SELECT *, min(account_idx) OVER (PARTITION BY device_key) AS anchor
    FROM seen WHERE device_key NOT IN ('', repeat('0', 32))
), edges (a, b) AS (
    SELECT account_idx, anchor FROM links UNION SELECT anchor, account_idx FROM links
), reached (origin, account_idx) AS (
    -- Only an account without a lower neighbour can be the lowest of its cluster.
    SELECT account_idx, account_idx FROM seen WHERE account_idx NOT IN (SELECT a FROM edges WHERE b < a)
    UNION SELECT origin, b FROM reached JOIN edges ON a = account_idx
), members AS (
    SELECT account_idx, min(origin) AS cluster_id FROM reached GROUP BY account_idx
), clusters AS (
    SELECT cluster_id, count(DISTINCT account_idx) AS cluster_accounts, count(DISTINCT device_key) AS cluster_devices
    FROM members LEFT JOIN links USING (account_idx)
    GROUP BY cluster_id
)
SELECT account_idx, cluster_id, cluster_accounts, cluster_devices FROM members JOIN clusters USING (cluster_id)
