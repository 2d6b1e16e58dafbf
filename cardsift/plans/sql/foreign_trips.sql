-- uses: payments
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY transaction_ts, transaction_id) AS place,
        row_number() OVER (PARTITION BY customer_id, is_foreign ORDER BY transaction_ts, transaction_id) AS among_alike
    FROM payments
), trips AS (
    SELECT
        customer_id, customer_tier, min(place) AS first_place, arg_min(transaction_id, place) AS first_transaction_id,
        min(transaction_ts) AS start_ts, max(transaction_ts) AS end_ts, count(*) AS txn_count
    FROM islands
    WHERE is_foreign
    GROUP BY customer_id, customer_tier, place - among_alike
)
SELECT
    t.customer_id, t.first_transaction_id, t.start_ts, t.end_ts, t.txn_count, count(*) AS trips_365d,
    (any_value(t.customer_tier) = 'PLATINUM' AND count(*) > 4) IS TRUE AS is_frequent_traveler
FROM trips t JOIN trips e
    ON e.customer_id = t.customer_id AND e.first_place <= t.first_place AND e.start_ts >= t.start_ts - INTERVAL 365 DAY
GROUP BY ALL
