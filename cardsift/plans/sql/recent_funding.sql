-- uses: payments
SELECT
    p.transaction_id, p.customer_id, count(e.event_id) AS funding_count,
    sum(e.amount_usd)::DECIMAL(24, 2) AS funding_usd, funding_count > 0 AS has_recent_funding
FROM payments p LEFT JOIN (SELECT DISTINCT * FROM account_events WHERE event_type = 'INBOUND_TRANSFER') e
    ON e.customer_id = p.customer_id
    AND e.event_ts < p.transaction_ts AND e.event_ts >= p.transaction_ts - INTERVAL 48 HOUR
WHERE p.is_crypto
GROUP BY p.transaction_id, p.customer_id
