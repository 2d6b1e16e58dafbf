-- uses: rule_verdicts, playbook_verdicts
SELECT
    ifnull(r.parsed_decision, 'ABSENT') AS rules_decision, ifnull(r.pattern_matched, 'ABSENT') AS rules_pattern,
    ifnull(p.decision, 'ABSENT') AS playbook_decision, ifnull(p.pattern_matched, 'ABSENT') AS playbook_pattern,
    count(*) AS txn_count, count(*) / sum(count(*)) OVER () AS share, rules_decision = playbook_decision AS agrees
FROM rule_verdicts r FULL JOIN playbook_verdicts p USING (transaction_id)
GROUP BY 1, 2, 3, 4
