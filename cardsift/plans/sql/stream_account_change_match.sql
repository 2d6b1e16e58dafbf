-- uses: latest_account_changes
SELECT
    transaction_id, customer_id, event_id, event_type,
    (epoch_us(transaction_ts) - epoch_us(event_ts)) // 1000000 AS gap_seconds
FROM latest_account_changes
WHERE needs_review AND change_count > 0
