-- uses: queue_writes
SELECT
    * EXCLUDE (built_at, snapshot_no, is_update, old_amount, is_last),
    CASE WHEN snapshot_no = 3 THEN 'UNCHANGED' WHEN is_update THEN 'UPDATED' ELSE 'INSERTED' END AS merge_action
FROM queue_writes
WHERE built_at = 3 AND is_last
