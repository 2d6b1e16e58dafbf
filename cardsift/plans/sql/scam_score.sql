-- uses: payments, first_crypto, customer_demographics, recent_funding
SELECT
    transaction_id, p.customer_id, is_first_crypto, is_atypical, has_recent_funding,
    (amount_usd % 1000 = 0) IS TRUE AS is_round_amount,
    is_first_crypto::INTEGER + is_atypical::INTEGER + has_recent_funding::INTEGER + is_round_amount::INTEGER
        AS signal_count,
    signal_count >= 3 AS is_probable_victim
FROM payments p
JOIN first_crypto USING (transaction_id)
JOIN customer_demographics USING (transaction_id)
JOIN recent_funding USING (transaction_id)
