-- uses: payments
SELECT
    p.transaction_id, p.customer_id, count(h.transaction_id) AS foreign_count_365d,
    (p.customer_tier IN ('GOLD', 'PLATINUM') AND foreign_count_365d >= 3) IS TRUE AS has_travel_history
FROM payments p LEFT JOIN (FROM payments WHERE is_foreign) h
    ON h.customer_id = p.customer_id
    AND h.transaction_ts < p.transaction_ts AND h.transaction_ts >= p.transaction_ts - INTERVAL 365 DAY
GROUP BY p.transaction_id, p.customer_id, p.customer_tier
