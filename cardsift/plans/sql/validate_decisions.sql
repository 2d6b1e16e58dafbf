-- uses: checked_runs
SELECT run_id, transaction_id, is_valid, error, decision, confidence, pattern_matched, effective_decision
FROM checked_runs
