-- Each merchant's newest profile, once.
SELECT DISTINCT * FROM merchants
WHERE load_seq IN (SELECT max(load_seq) FROM merchants GROUP BY merchant_id)
