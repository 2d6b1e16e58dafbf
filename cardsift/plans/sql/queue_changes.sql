-- uses: queue_writes
SELECT snapshot_no - 2 AS read_no, 'INSERT' AS action, * EXCLUDE (built_at, snapshot_no, old_amount, is_last)
FROM queue_writes
WHERE built_at = 3
UNION ALL
SELECT 2, 'DELETE', * EXCLUDE (built_at, snapshot_no, old_amount, is_last) REPLACE (old_amount AS amount_usd)
FROM queue_writes
WHERE built_at = 3 AND is_update
