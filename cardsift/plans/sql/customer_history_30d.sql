-- uses: payments
SELECT
    p.transaction_id, p.customer_id,
    count(h.transaction_id) AS txn_count,
    count(*) FILTER (h.authorization_status = 'DECLINED') AS declined_count,
    sum(h.amount_usd)::DECIMAL(24, 2) AS total_usd,
    max(h.amount_usd) AS max_usd,
    count(DISTINCT h.merchant_id) AS merchant_count,
    count(DISTINCT h.device_id) AS device_count,
    max(h.transaction_ts) AS last_txn_ts
FROM payments p LEFT JOIN payments h
    ON h.customer_id = p.customer_id
    AND h.transaction_ts < p.transaction_ts AND h.transaction_ts >= p.transaction_ts - INTERVAL 30 DAY
WHERE p.needs_review
GROUP BY ALL
