-- uses: rule_verdicts
SELECT
    transaction_id, parsed_decision AS decision, confidence, pattern_matched, justification,
    'transaction_history_analyst,fraud_pattern_search' AS tools_used
FROM rule_verdicts
