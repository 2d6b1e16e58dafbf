-- uses: joined_records, snapshots
-- The feature table at every snapshot. Snapshot 0 has all transactions but only the profiles of snapshot 3.
WITH states AS (
    SELECT snapshot_no, loaded_before, loaded_before AS profiles_before FROM snapshots
    UNION ALL
    SELECT 0, TIMESTAMP 'infinity', loaded_before FROM snapshots WHERE snapshot_no = 3
), first_uses AS (
    SELECT snapshot_no, customer_id, device_id, min(transaction_ts) AS first_ts
    FROM card_transactions JOIN states ON loaded_at < loaded_before
    GROUP BY ALL
)
SELECT
    s.snapshot_no,
    r.* EXCLUDE (loaded_at, profiles_loaded_at),
    count(*) OVER (in_order ROWS 10 PRECEDING) AS txn_count_15m,
    (round(avg((amount_usd * 100)::BIGINT * 10000) OVER (in_order ROWS 20 PRECEDING))::BIGINT * 0.000001)
        ::DECIMAL(18, 6) AS avg_amt_1d,
    geo_mismatch AS geo_mismatch_flag,
    NOT EXISTS (
        FROM first_uses u
        WHERE u.snapshot_no = s.snapshot_no AND u.customer_id = r.customer_id AND u.first_ts < r.transaction_ts
            AND (u.device_id <> r.device_id) IS NOT TRUE
    ) AS is_new_device,
    (hour(transaction_ts) IN (2, 3, 4, 5)) IS TRUE AS is_off_hours,
    (mcc_code IN ('6051', '4829')) IS TRUE AS is_crypto_txn,
    (amount_usd % 1000 = 0) IS TRUE AS is_round_amount,
    is_high_value_txn AND avg_monthly_spend_usd IS NOT NULL AS is_extreme_value
FROM joined_records r JOIN states s ON r.loaded_at < s.loaded_before AND r.profiles_loaded_at < s.profiles_before
WINDOW in_order AS (PARTITION BY s.snapshot_no, customer_id ORDER BY transaction_ts NULLS LAST, record_no)
