-- uses: payments
WITH pairs AS (
    SELECT
        p.transaction_id, p.customer_id, h.amount_usd,
        h.transaction_ts >= p.transaction_ts - INTERVAL 15 MINUTE AS near
    FROM payments p JOIN payments h
        ON h.customer_id = p.customer_id
        AND h.transaction_ts BETWEEN p.transaction_ts - INTERVAL 24 HOUR AND p.transaction_ts
)
SELECT
    transaction_id, customer_id,
    count(*) FILTER (near) AS count_15m,
    (sum(amount_usd) FILTER (near))::DECIMAL(24, 2) AS sum_15m,
    avg(amount_usd) FILTER (near) AS mean_15m,
    count(*) AS count_1d, sum(amount_usd)::DECIMAL(24, 2) AS sum_1d, avg(amount_usd) AS mean_1d,
    count_15m >= 3 AS is_burst
FROM pairs
GROUP BY transaction_id, customer_id
