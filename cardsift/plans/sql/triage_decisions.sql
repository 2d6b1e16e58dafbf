-- uses: rule_verdicts
SELECT transaction_id, customer_id, parsed_decision, confidence, pattern_matched, justification FROM rule_verdicts
