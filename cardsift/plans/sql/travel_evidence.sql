-- uses: payments
SELECT
    p.transaction_id, p.customer_id, p.txn_country,
    bool_or(h.is_airline AND h.authorization_status = 'APPROVED') IS TRUE AS has_airline,
    bool_or(h.is_hotel AND h.txn_country = p.txn_country) IS TRUE AS has_hotel,
    bool_or(
        h.is_ride AND h.txn_country = p.txn_country AND h.transaction_ts >= p.transaction_ts - INTERVAL 72 HOUR
    ) IS TRUE AS has_ride,
    has_airline OR has_hotel OR has_ride AS recent_travel
FROM payments p LEFT JOIN payments h
    ON h.customer_id = p.customer_id
    AND h.transaction_ts < p.transaction_ts AND h.transaction_ts >= p.transaction_ts - INTERVAL 14 DAY
GROUP BY p.transaction_id, p.customer_id, p.txn_country
