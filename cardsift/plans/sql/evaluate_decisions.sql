-- uses: rule_verdicts, playbook_verdicts, analyst_labels
WITH decided AS (
    SELECT 'rules' AS policy, transaction_id, parsed_decision AS given FROM rule_verdicts
    UNION ALL
    SELECT 'playbook', transaction_id, decision FROM playbook_verdicts
), grid AS (
    SELECT policy, unnest(['AUTO_BLOCK', 'ESCALATE', 'DISMISS']) AS decision
    FROM (VALUES ('rules'), ('playbook')) AS policies(policy)
)
SELECT
    policy, decision,
    count(label) FILTER (given = decision) AS predicted,
    count(*) FILTER (label = decision) AS actual,
    count(*) FILTER (given = decision AND label = decision) AS correct,
    correct / nullif(predicted, 0) AS class_precision,
    correct / nullif(actual, 0) AS class_recall,
    avg((label = 'DISMISS')::INTEGER) FILTER (given = 'AUTO_BLOCK') AS false_block_rate,
    avg((given <> 'ESCALATE')::INTEGER) AS reviews_avoided
FROM grid LEFT JOIN decided USING (policy) LEFT JOIN analyst_labels USING (transaction_id)
GROUP BY policy, decision
