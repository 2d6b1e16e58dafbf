-- uses: playbook_judgements
-- The full policy's verdicts without their wording.
SELECT transaction_id, customer_id, decision, confidence, pattern_matched FROM playbook_judgements
