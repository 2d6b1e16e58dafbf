-- Each customer's newest profile, once.
SELECT DISTINCT * FROM cardholders
WHERE load_seq IN (SELECT max(load_seq) FROM cardholders GROUP BY customer_id)
