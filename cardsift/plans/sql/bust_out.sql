-- uses: test_charge_runs
SELECT
    transaction_id, customer_id, transaction_ts, amount_usd, small_count, small_mean,
    if(is_bust_out, 'HIGH', 'LOW') AS priority
FROM test_charge_runs p
WHERE is_bust_out OR (
    is_small
    AND 3 <= (
        SELECT count(*) FROM test_charge_runs h
        WHERE h.customer_id = p.customer_id AND h.is_small
            AND h.transaction_ts BETWEEN p.transaction_ts - INTERVAL 15 MINUTE AND p.transaction_ts
    )
    AND NOT EXISTS (
        FROM test_charge_runs b
        WHERE b.customer_id = p.customer_id AND b.is_bust_out
            AND b.transaction_ts BETWEEN p.transaction_ts AND p.transaction_ts + INTERVAL 30 MINUTE
    )
)
