-- Each transaction's newest version, once.
SELECT DISTINCT * FROM card_transactions
WHERE load_seq IN (SELECT max(load_seq) FROM card_transactions GROUP BY transaction_id)
