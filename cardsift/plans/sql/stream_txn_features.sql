-- uses: txn_features
SELECT
    transaction_id, customer_id, merchant_id, amount_usd, transaction_ts, txn_count_15m, avg_amt_1d,
    geo_mismatch_flag, is_new_device, is_off_hours, is_crypto_txn, is_round_amount, is_extreme_value
FROM txn_features
