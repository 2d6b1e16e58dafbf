-- uses: payments, real_zones
SELECT
    transaction_id, customer_id, time_zone,
    timezone(z.name, timezone('UTC', transaction_ts)) AS local_ts,
    (hour(local_ts) IN (2, 3, 4)) IS TRUE AS is_home_night
FROM payments LEFT JOIN home_zones USING (home_country, home_city) LEFT JOIN real_zones z ON z.name = time_zone
