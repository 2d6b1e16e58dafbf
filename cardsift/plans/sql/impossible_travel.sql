-- uses: payments
SELECT
    transaction_id, customer_id, ip_country,
    lag(transaction_id) OVER in_order AS previous_transaction_id,
    lag(ip_country) OVER in_order AS previous_country,
    (epoch_us(transaction_ts) - epoch_us(lag(transaction_ts) OVER in_order)) // 1000000 AS gap_seconds
FROM payments
WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id)
QUALIFY card_present AND ip_country <> previous_country
    AND transaction_ts <= lag(transaction_ts) OVER in_order + INTERVAL 2 HOUR
