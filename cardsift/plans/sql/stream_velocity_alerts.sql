-- uses: payments
SELECT
    customer_id,
    time_bucket(INTERVAL 5 MINUTE, transaction_ts) - to_minutes(back) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS txn_count, count(*) FILTER (is_small) AS small_count, sum(amount_usd)::DECIMAL(24, 2) AS total_usd
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM payments)
GROUP BY customer_id, window_start
HAVING count(*) >= 3
