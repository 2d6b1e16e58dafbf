-- uses: checked_runs, analyst_labels
SELECT
    model, count(*) AS run_count, count(*) FILTER (is_valid) AS valid_count,
    count(label) FILTER (is_valid) AS labeled_count,
    avg((effective_decision = label)::INTEGER) AS accuracy,
    sum(ifnull(cost_usd, 0))::DOUBLE / nullif(valid_count, 0) AS cost_per_decision
FROM checked_runs LEFT JOIN analyst_labels USING (transaction_id)
GROUP BY model
