-- uses: payments
-- Every payment with the customer's small charges of the half hour before it.
SELECT
    p.transaction_id, p.customer_id, p.transaction_ts, p.amount_usd, p.is_small,
    count(h.amount_usd) AS small_count, sum(h.amount_usd)::DECIMAL(24, 2) AS small_total_usd,
    avg(h.amount_usd) AS small_mean, min(h.transaction_ts) AS burst_start_ts,
    (small_count >= 3 AND p.amount_usd * small_count > 50 * small_total_usd) IS TRUE AS is_bust_out
FROM payments p LEFT JOIN (FROM payments WHERE is_small) h
    ON h.customer_id = p.customer_id
    AND h.transaction_ts < p.transaction_ts AND h.transaction_ts >= p.transaction_ts - INTERVAL 30 MINUTE
GROUP BY p.transaction_id, p.customer_id, p.transaction_ts, p.amount_usd, p.is_small
