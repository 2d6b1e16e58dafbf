-- uses: payments
SELECT
    p.transaction_id, p.customer_id, count(*) AS payments_7d, count(DISTINCT h.transaction_ts::DATE) AS dates_7d,
    sum(h.amount_usd)::DECIMAL(24, 2) AS total_7d_usd, payments_7d >= 3 AND dates_7d > 1 AS is_split
FROM payments p JOIN payments h
    ON h.customer_id = p.customer_id
    AND h.transaction_ts BETWEEN p.transaction_ts - INTERVAL 168 HOUR AND p.transaction_ts
WHERE p.is_crypto AND h.is_crypto
GROUP BY p.transaction_id, p.customer_id
