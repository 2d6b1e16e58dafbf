-- uses: feature_snapshots
SELECT
    transaction_id, customer_id, txn_count_15m, avg_amt_1d,
    geo_mismatch_flag, is_new_device, is_off_hours, is_crypto_txn, is_round_amount, is_extreme_value,
    count(*) FILTER (snapshot_no = 0) AS rows_before,
    count(*) FILTER (snapshot_no = 4) AS rows_after
FROM feature_snapshots
GROUP BY ALL
HAVING rows_before <> rows_after
