-- uses: judgements
SELECT
    transaction_id, decision, if(snapshot_no = 3, TIMESTAMP '2025-10-01', TIMESTAMP '2026-01-01') AS decision_time,
    parsed_decision, confidence, pattern_matched
FROM judgements
WHERE built_at = 3 AND is_last
