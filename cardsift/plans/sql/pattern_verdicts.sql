-- The decision and confidence of each pattern.
SELECT * FROM (VALUES
    ('P-001', 'AUTO_BLOCK', 92), ('P-002', 'AUTO_BLOCK', 90), ('P-003', 'AUTO_BLOCK', 95),
    ('P-004', 'ESCALATE', 80), ('P-005', 'DISMISS', 85), ('NONE', 'ESCALATE', 60)
) AS verdicts(pattern_matched, parsed_decision, confidence)
