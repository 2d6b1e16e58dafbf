-- uses: rule_verdicts, analyst_labels
SELECT
    rule,
    count(transaction_id) AS matched,
    count(*) FILTER (pattern_matched = rule) AS decided,
    count(label) AS labeled,
    avg((label <> 'DISMISS')::INTEGER) AS fraud_rate
FROM unnest(['P-001', 'P-002', 'P-003', 'P-004', 'P-005', 'NONE']) AS rules(rule)
LEFT JOIN rule_verdicts ON contains(rules_matched, rule) OR pattern_matched = rule
LEFT JOIN analyst_labels USING (transaction_id)
GROUP BY rule
