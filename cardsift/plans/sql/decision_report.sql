-- uses: rule_verdicts
SELECT transaction_id, parsed_decision, confidence, pattern_matched, decision FROM rule_verdicts
