-- uses: queue_snapshots
-- Every row that merges insert or update, for a queue first built at each snapshot and merged at all later ones.
WITH steps AS (
    SELECT
        built_at, snapshot_no, transaction_id, amount_usd,
        first_value(snapshot_no) OVER merges AS inserted_at,
        lag(amount_usd) OVER merges AS old_amount
    FROM queue_snapshots JOIN (VALUES (1), (3), (4)) AS starts(built_at) ON snapshot_no >= built_at
    WINDOW merges AS (PARTITION BY built_at, transaction_id ORDER BY snapshot_no)
)
SELECT
    s.built_at, s.snapshot_no, s.snapshot_no > s.inserted_at AS is_update, s.old_amount,
    s.snapshot_no = max(s.snapshot_no) OVER (PARTITION BY s.built_at, s.transaction_id) AS is_last,
    q.* EXCLUDE (snapshot_no) REPLACE (s.amount_usd AS amount_usd)
FROM steps s JOIN queue_snapshots q ON q.transaction_id = s.transaction_id AND q.snapshot_no = s.inserted_at
WHERE s.snapshot_no = s.inserted_at OR s.amount_usd IS DISTINCT FROM s.old_amount
