-- uses: latest_account_changes
SELECT
    transaction_id, customer_id, change_count, change_count > 0 AS has_recent_change,
    event_type AS last_change_type, event_ts AS last_change_ts
FROM latest_account_changes
