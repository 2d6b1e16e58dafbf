-- uses: checked_runs, analyst_labels
WITH last_runs AS (
    SELECT decision, confidence, label
    FROM checked_runs LEFT JOIN analyst_labels USING (transaction_id)
    WHERE run_id IN (SELECT max(run_id) FROM checked_runs WHERE is_valid GROUP BY transaction_id)
), outcomes AS (
    SELECT threshold, label, if(decision = 'AUTO_BLOCK' AND confidence < threshold, 'ESCALATE', decision) AS given
    FROM range(101) AS thresholds(threshold) LEFT JOIN last_runs ON true
)
SELECT
    threshold::INTEGER AS threshold,
    count(*) FILTER (given = 'AUTO_BLOCK') AS blocks,
    count(*) FILTER (given = 'ESCALATE') AS escalations,
    count(*) FILTER (given = 'AUTO_BLOCK' AND label = 'DISMISS')
        / nullif(count(label) FILTER (given = 'AUTO_BLOCK'), 0) AS false_block_rate,
    count(*) FILTER (given <> 'ESCALATE') / nullif(count(given), 0) AS reviews_avoided,
    (reviews_avoided >= 0.6 AND false_block_rate < 0.02) IS TRUE AS meets_goal
FROM outcomes
GROUP BY outcomes.threshold
