-- uses: payments, newest_cases
SELECT
    merchant_id,
    count(DISTINCT p.customer_id) AS customer_count,
    count(DISTINCT c.customer_id) AS victim_count,
    victim_count / customer_count AS victim_rate,
    victim_rate / (sum(victim_count) OVER () / sum(customer_count) OVER ()) AS lift
FROM payments p LEFT JOIN newest_cases c
    ON c.customer_id = p.customer_id
    AND p.transaction_ts < c.first_fraud_txn_ts AND p.transaction_ts >= c.first_fraud_txn_ts - INTERVAL 14 DAY
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
QUALIFY victim_count >= 3
