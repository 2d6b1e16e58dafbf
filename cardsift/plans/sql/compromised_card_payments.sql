-- uses: payments, newest_cases
WITH victims AS (
    SELECT merchant_id, p.customer_id, min(detected_at_ts) AS known_at
    FROM payments p JOIN newest_cases c
        ON c.customer_id = p.customer_id
        AND p.transaction_ts < c.first_fraud_txn_ts AND p.transaction_ts >= c.first_fraud_txn_ts - INTERVAL 14 DAY
    WHERE merchant_id IS NOT NULL AND detected_at_ts >= first_fraud_txn_ts
    GROUP BY ALL
), compromised AS (
    SELECT merchant_id, min(known_at) AS known_since
    FROM (SELECT *, count(*) OVER (PARTITION BY merchant_id ORDER BY known_at) AS known_victims FROM victims) v
    WHERE known_victims >= 3 AND 10 * known_victims >= (
        SELECT count(DISTINCT customer_id) FROM payments p
        WHERE p.merchant_id = v.merchant_id AND p.transaction_ts <= v.known_at
    )
    GROUP BY merchant_id
)
SELECT
    p.transaction_id, p.customer_id, count(*) OVER (PARTITION BY p.transaction_id) AS exposure_count,
    e.transaction_id AS exposure_transaction_id, e.merchant_id AS compromised_merchant_id, known_since
FROM payments e JOIN compromised USING (merchant_id) JOIN payments p
    ON p.customer_id = e.customer_id AND known_since < p.transaction_ts
    AND e.transaction_ts < p.transaction_ts AND e.transaction_ts >= p.transaction_ts - INTERVAL 14 DAY
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY e.transaction_ts DESC, e.transaction_id DESC) = 1
