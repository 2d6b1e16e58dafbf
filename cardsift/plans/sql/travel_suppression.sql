-- uses: payments, travel_history, travel_evidence, device_continuity, proxy_ip
SELECT
    transaction_id, p.customer_id, has_travel_history, recent_travel, is_established_device, is_proxy,
    has_travel_history::INTEGER + recent_travel::INTEGER + is_established_device::INTEGER + (NOT is_proxy)::INTEGER
        AS criteria_met,
    CASE criteria_met WHEN 4 THEN 'SUPPRESS' WHEN 3 THEN 'STANDARD_REVIEW' ELSE 'NO_SUPPRESSION' END AS outcome,
    risk_score::BIGINT - if(criteria_met = 3, 30, 0) AS adjusted_score
FROM payments p
JOIN travel_history USING (transaction_id)
JOIN travel_evidence USING (transaction_id)
JOIN device_continuity USING (transaction_id)
JOIN proxy_ip USING (transaction_id)
WHERE is_foreign
