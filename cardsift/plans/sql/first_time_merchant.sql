-- uses: payments
WITH firsts AS (SELECT customer_id, merchant_id, min(transaction_ts) AS first_ts FROM payments GROUP BY ALL)
SELECT transaction_id, customer_id, merchant_id, first_ts, (first_ts = transaction_ts) IS TRUE AS is_first_time_merchant
FROM payments LEFT JOIN firsts USING (customer_id, merchant_id)
