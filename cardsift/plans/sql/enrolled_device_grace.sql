-- uses: payments
SELECT *, is_unseen_device AND NOT in_grace AS is_suspect_device
FROM (
    SELECT
        transaction_id, customer_id, device_id,
        device_id IS NOT NULL AND NOT EXISTS (
            FROM payments h
            WHERE h.customer_id = p.customer_id AND h.device_id = p.device_id AND h.transaction_ts < p.transaction_ts
        ) AS is_unseen_device,
        EXISTS (
            FROM account_events e
            WHERE e.event_type = 'DEVICE_CONFIRMED' AND e.customer_id = p.customer_id AND e.device_id = p.device_id
                AND e.event_ts BETWEEN p.transaction_ts - INTERVAL 7 DAY AND p.transaction_ts
        ) AS in_grace
    FROM payments p
)
