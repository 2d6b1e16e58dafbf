-- Each fraud case's newest version, once.
SELECT DISTINCT * FROM fraud_cases
WHERE load_seq IN (SELECT max(load_seq) FROM fraud_cases GROUP BY case_id)
