-- uses: joined_records
SELECT transaction_id, customer_id, amount_usd, geo_mismatch, is_new_merchant, is_high_value_txn
FROM joined_records
WHERE initial_decision = 'REVIEW'
