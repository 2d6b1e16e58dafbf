-- uses: newest_transactions, newest_cardholders, newest_merchants
-- Current transactions that have a customer and a time, with their profiles and the common tests.
SELECT
    t.*,
    c.* EXCLUDE (customer_id, loaded_at, load_seq),
    m.merchant_name, m.merchant_risk_rating, m.registered_date, m.country AS merchant_country,
    CASE WHEN t.card_present THEN t.ip_country ELSE m.country END AS txn_country,
    (txn_country <> c.home_country) IS TRUE AS is_foreign,
    (t.amount_usd > 0 AND t.amount_usd < 10) IS TRUE AS is_small,
    (t.amount_usd > 5 * c.avg_monthly_spend_usd) IS TRUE AS is_high_value,
    (t.mcc_code IN ('6051', '4829')) IS TRUE AS is_crypto,
    (t.mcc_code IN ('5944', '5732', '4829')) IS TRUE AS is_favored_mcc,
    (t.risk_score >= 70 AND t.initial_decision = 'REVIEW') IS TRUE AS needs_review,
    CASE WHEN regexp_full_match(t.mcc_code, '[0-9]{4}') THEN TRY_CAST(t.mcc_code AS INTEGER) END AS mcc,
    mcc BETWEEN 3000 AND 3299 OR mcc = 4511 AS is_airline,
    mcc BETWEEN 3501 AND 3999 OR mcc = 7011 AS is_hotel,
    mcc = 4121 AS is_ride
FROM newest_transactions t
LEFT JOIN newest_cardholders c ON c.customer_id = t.customer_id
LEFT JOIN newest_merchants m ON m.merchant_id = t.merchant_id
WHERE t.customer_id IS NOT NULL AND t.transaction_ts IS NOT NULL
