-- uses: payments
-- Every payment with the number of account changes in the day before it, and the latest of them.
WITH changes AS (
    SELECT DISTINCT * FROM account_events
    WHERE event_type IN ('PASSWORD_RESET', 'EMAIL_CHANGE', 'PHONE_CHANGE', 'DEVICE_ENROLLED', 'SIM_SWAP')
)
SELECT
    p.transaction_id, p.customer_id, p.transaction_ts, p.needs_review, e.event_id, e.event_type, e.event_ts,
    count(e.event_id) OVER (PARTITION BY p.transaction_id) AS change_count
FROM payments p LEFT JOIN changes e
    ON e.customer_id = p.customer_id
    AND e.event_ts < p.transaction_ts AND e.event_ts >= p.transaction_ts - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY e.event_ts DESC, e.event_id DESC) = 1
