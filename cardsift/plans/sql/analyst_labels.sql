-- Each transaction's last verdict, where that is a known decision.
SELECT transaction_id, decision AS label FROM analyst_verdicts
WHERE verdict_id IN (SELECT max(verdict_id) FROM analyst_verdicts GROUP BY transaction_id)
    AND decision IN ('AUTO_BLOCK', 'ESCALATE', 'DISMISS')
