SELECT * EXCLUDE (loaded_at, load_seq) FROM card_transactions
WHERE regexp_matches(transaction_id, '(?s)^TXN.TEST')
