-- uses: payments
WITH marked AS (
    SELECT *, (transaction_ts <= lag(transaction_ts) OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM payments
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_ts)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY customer_id ORDER BY transaction_ts) AS session_no FROM marked
)
SELECT
    customer_id, min(transaction_ts) AS session_start, max(transaction_ts) AS session_end, count(*) AS txn_count,
    count(DISTINCT merchant_id) AS merchant_count, sum(amount_usd)::DECIMAL(24, 2) AS total_usd
FROM numbered
GROUP BY customer_id, session_no
