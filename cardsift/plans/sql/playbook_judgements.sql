-- uses: payments, takeover_match, test_charge_runs, scam_score
-- uses: travel_suppression, geo_anomaly_signals, pattern_verdicts
-- The full policy's verdicts with what its rules read, without their wording.
SELECT
    transaction_id, p.customer_id, p.amount_usd, is_takeover, is_bust_out,
    is_probable_victim IS TRUE AS is_probable_victim, outcome AS travel_outcome,
    is_geo_anomaly IS TRUE AS is_geo_anomaly, v.parsed_decision AS decision, v.confidence, v.pattern_matched
FROM payments p
LEFT JOIN takeover_match USING (transaction_id)
LEFT JOIN test_charge_runs USING (transaction_id)
LEFT JOIN scam_score USING (transaction_id)
LEFT JOIN travel_suppression USING (transaction_id)
LEFT JOIN geo_anomaly_signals USING (transaction_id)
JOIN pattern_verdicts v ON v.pattern_matched = CASE
    WHEN is_takeover THEN 'P-003'
    WHEN is_bust_out THEN 'P-001'
    WHEN is_probable_victim THEN 'P-004'
    WHEN outcome = 'SUPPRESS' THEN 'P-005'
    WHEN outcome = 'NO_SUPPRESSION' AND is_geo_anomaly THEN 'P-002'
    ELSE 'NONE'
END
WHERE needs_review
