-- uses: payments, newest_cardholders, real_zones
WITH logins AS (
    SELECT DISTINCT event_id, customer_id, event_ts, device_id FROM account_events
    WHERE event_type = 'LOGIN' AND customer_id IS NOT NULL AND event_ts IS NOT NULL
), uses AS (
    SELECT customer_id, device_id, event_ts FROM logins
    UNION
    SELECT customer_id, device_id, transaction_ts FROM payments
)
SELECT *, is_unseen_device AND NOT in_grace AND is_home_night AS is_alert
FROM (
    SELECT
        l.*,
        device_id IS NOT NULL AND NOT EXISTS (
            FROM uses u WHERE u.customer_id = l.customer_id AND u.device_id = l.device_id AND u.event_ts < l.event_ts
        ) AS is_unseen_device,
        EXISTS (
            FROM account_events e
            WHERE e.event_type = 'DEVICE_CONFIRMED' AND e.customer_id = l.customer_id AND e.device_id = l.device_id
                AND e.event_ts BETWEEN l.event_ts - INTERVAL 7 DAY AND l.event_ts
        ) AS in_grace,
        (hour(timezone(z.name, timezone('UTC', event_ts))) IN (2, 3, 4)) IS TRUE AS is_home_night,
        EXISTS (
            FROM account_events e
            WHERE e.event_type IN ('PASSWORD_RESET', 'EMAIL_CHANGE', 'PHONE_CHANGE', 'DEVICE_ENROLLED', 'SIM_SWAP')
                AND e.customer_id = l.customer_id
                AND e.event_ts < l.event_ts AND e.event_ts >= l.event_ts - INTERVAL 24 HOUR
        ) AS has_recent_change
    FROM logins l
    LEFT JOIN newest_cardholders USING (customer_id)
    LEFT JOIN home_zones USING (home_country, home_city)
    LEFT JOIN real_zones z ON z.name = time_zone
)
