-- uses: feature_snapshots
-- The queue as a rebuild at each snapshot would leave it.
SELECT
    snapshot_no, transaction_id, customer_id, merchant_id, amount_usd, transaction_ts, risk_score,
    initial_decision, txn_count_15m, avg_amt_1d,
    geo_mismatch_flag, is_new_device, is_off_hours, is_crypto_txn, is_round_amount, is_extreme_value
FROM feature_snapshots
WHERE snapshot_no > 0 AND risk_score >= 70 AND initial_decision = 'REVIEW'
QUALIFY row_number() OVER (
    PARTITION BY snapshot_no, transaction_id ORDER BY transaction_ts DESC NULLS FIRST, record_no DESC
) = 1
