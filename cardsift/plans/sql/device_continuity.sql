-- uses: payments
WITH firsts AS (SELECT customer_id, device_id, min(transaction_ts) AS first_seen_ts FROM payments GROUP BY ALL)
SELECT
    transaction_id, customer_id, device_id, first_seen_ts,
    (epoch_us(transaction_ts) - epoch_us(first_seen_ts)) // 86400000000 AS device_age_days,
    (device_age_days >= 30) IS TRUE AS is_established_device
FROM payments LEFT JOIN firsts USING (customer_id, device_id)
