SELECT
    customer_id, device_id, min(transaction_ts) AS first_seen_ts, max(transaction_ts) AS last_seen_ts,
    first(transaction_id ORDER BY transaction_ts, transaction_id) AS first_transaction_id,
    last_seen_ts >= first_seen_ts + INTERVAL 30 DAY AS is_established
FROM card_transactions
WHERE customer_id IS NOT NULL AND device_id IS NOT NULL AND transaction_ts IS NOT NULL
GROUP BY customer_id, device_id
