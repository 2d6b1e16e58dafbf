-- uses: payments
SELECT
    transaction_id, customer_id,
    min(transaction_ts) OVER (PARTITION BY customer_id) AS first_crypto_ts,
    rank() OVER (PARTITION BY customer_id ORDER BY transaction_ts) - 1 AS prior_crypto_count,
    prior_crypto_count = 0 AS is_first_crypto
FROM payments
WHERE is_crypto
