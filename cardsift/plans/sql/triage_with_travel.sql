-- uses: rule_verdicts, pattern_verdicts, travel_history, travel_evidence
WITH informed AS (
    SELECT r.*, h.has_travel_history IS TRUE AS has_travel_history, e.recent_travel IS TRUE AS recent_travel
    FROM rule_verdicts r
    LEFT JOIN travel_history h USING (transaction_id)
    LEFT JOIN travel_evidence e USING (transaction_id)
)
SELECT transaction_id, has_travel_history, recent_travel, v.parsed_decision, v.confidence, v.pattern_matched
FROM informed i JOIN pattern_verdicts v ON v.pattern_matched = if(
    i.pattern_matched = 'NONE' AND geo_mismatch_flag AND has_travel_history AND recent_travel
        AND NOT is_new_device AND NOT is_off_hours,
    'P-005',
    i.pattern_matched
)
