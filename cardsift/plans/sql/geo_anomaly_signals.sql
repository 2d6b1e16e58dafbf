-- uses: payments
WITH looked_back AS (
    SELECT
        p.transaction_id,
        max(h.transaction_ts) FILTER (h.is_airline OR h.is_hotel OR h.is_ride) AS last_travel_ts,
        max(h.transaction_ts) FILTER (h.is_foreign) AS last_foreign_ts
    FROM payments p LEFT JOIN payments h ON h.customer_id = p.customer_id AND h.transaction_ts < p.transaction_ts
    WHERE p.is_foreign
    GROUP BY ALL
)
SELECT
    transaction_id, customer_id, txn_country,
    (last_travel_ts >= transaction_ts - INTERVAL 14 DAY) IS NOT TRUE AS is_geo_anomaly,
    (ip_country NOT IN (home_country, txn_country)) IS TRUE AS is_third_country_ip,
    is_favored_mcc,
    is_high_value AND (last_foreign_ts >= transaction_ts - INTERVAL 24 HOUR) IS NOT TRUE AS is_lone_high_value,
    last_foreign_ts IS NULL AS is_first_foreign
FROM payments JOIN looked_back USING (transaction_id)
