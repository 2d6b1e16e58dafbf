-- uses: payments, time_velocity, customer_history_30d, recent_account_change
-- uses: travel_evidence, device_continuity, proxy_ip, newest_cases
SELECT
    transaction_id, p.customer_id, amount_usd, customer_tier, kyc_status, merchant_risk_rating, count_15m,
    txn_count AS history_count, total_usd AS history_usd, has_recent_change, recent_travel, device_age_days, is_proxy,
    (
        SELECT count(*) FROM newest_cases c WHERE c.customer_id = p.customer_id AND c.detected_at_ts < p.transaction_ts
    ) AS prior_cases
FROM payments p
JOIN customer_history_30d USING (transaction_id)
JOIN time_velocity USING (transaction_id)
JOIN recent_account_change USING (transaction_id)
JOIN travel_evidence USING (transaction_id)
JOIN device_continuity USING (transaction_id)
JOIN proxy_ip USING (transaction_id)
