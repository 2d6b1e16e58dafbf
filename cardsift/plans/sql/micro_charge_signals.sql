-- uses: payments
SELECT
    transaction_id, customer_id, is_small,
    (amount_usd > 0 AND right(amount_usd::VARCHAR, 3) IN ('.49', '.99')) IS TRUE AS has_test_ending,
    (mcc_code IN ('5815', '5816', '5967')) IS TRUE AS is_testing_mcc,
    (merchant_country <> home_country) IS TRUE AS is_foreign_merchant,
    card_present IS FALSE AS is_card_absent
FROM payments
