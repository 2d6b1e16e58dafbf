-- uses: queue_writes, pattern_verdicts
-- Every written queue row with the verdict of the triage rules, without travel inputs.
WITH traced AS (
    SELECT *, concat_ws(
        ',',
        if(is_new_device AND is_off_hours AND is_extreme_value, 'P-003', NULL),
        if(geo_mismatch_flag AND is_extreme_value AND is_new_device, 'P-002', NULL),
        if(txn_count_15m >= 3 AND is_new_device AND amount_usd < 9.50, 'P-001', NULL),
        if(is_crypto_txn AND is_round_amount, 'P-004', NULL)
    ) AS rules_matched
    FROM queue_writes
), reasons(pattern_matched, justification) AS (VALUES
    ('P-001', 'An unfamiliar device made a tiny charge in a run of transactions.'),
    ('P-002', 'An unfamiliar device spent far beyond the usual level from another country.'),
    ('P-003', 'An unfamiliar device spent far beyond the usual level at night.'),
    ('P-004', 'A round sum went to a crypto or transfer service, as scam victims are told to send.'),
    ('NONE', 'The score is high but no rule applies, so an analyst should decide.')
)
SELECT t.*, v.*, r.justification, to_json({
    'decision': v.parsed_decision, 'confidence': v.confidence, 'pattern_matched': v.pattern_matched,
    'justification': r.justification, 'tools_used': ['transaction_history_analyst', 'fraud_pattern_search']
})::VARCHAR AS decision
FROM traced t
JOIN pattern_verdicts v ON v.pattern_matched = if(t.rules_matched = '', 'NONE', left(t.rules_matched, 5))
JOIN reasons r ON r.pattern_matched = v.pattern_matched
