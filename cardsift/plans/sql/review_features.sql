-- uses: feature_snapshots
SELECT transaction_id, txn_count_15m, avg_amt_1d, geo_mismatch_flag, is_new_device, is_crypto_txn
FROM feature_snapshots
WHERE snapshot_no = 4 AND initial_decision = 'REVIEW'
