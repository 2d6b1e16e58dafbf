-- uses: test_charge_runs
SELECT transaction_id, customer_id, transaction_ts, amount_usd, small_count, small_total_usd, burst_start_ts
FROM test_charge_runs
WHERE is_bust_out
