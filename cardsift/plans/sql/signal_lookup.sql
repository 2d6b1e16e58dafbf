-- uses: fraud_signals
SELECT * FROM fraud_signals s
WHERE EXISTS (FROM analyst_verdicts v WHERE v.transaction_id = s.transaction_id AND v.decision = 'ESCALATE')
