-- Every transaction that ever needed review: when it first did, and its first run's start and finish.
SELECT transaction_id, min(loaded_at) AS due_at, min(started_at) AS started_at, min(finished_at) AS finished_at
FROM card_transactions LEFT JOIN agent_runs USING (transaction_id)
WHERE risk_score >= 70 AND initial_decision = 'REVIEW'
GROUP BY transaction_id
