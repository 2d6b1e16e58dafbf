-- Every combination of a transaction record and its two profile records. record_no orders versions and copies.
SELECT
    t.* EXCLUDE (loaded_at, load_seq),
    c.full_name, c.home_country, c.home_city, c.customer_tier, c.avg_monthly_spend_usd, c.account_open_date,
    m.merchant_name, m.merchant_category, m.merchant_risk_rating, m.chargeback_rate_pct,
    m.registered_date AS merchant_registered_date, m.is_high_risk_category,
    (t.ip_country <> c.home_country) IS TRUE AS geo_mismatch,
    (t.transaction_ts < date_trunc('month', m.registered_date) + INTERVAL 12 MONTH) IS TRUE AS is_new_merchant,
    (t.amount_usd > 5 * ifnull(c.avg_monthly_spend_usd, 0)) IS TRUE AS is_high_value_txn,
    t.loaded_at,
    greatest(c.loaded_at, m.loaded_at) AS profiles_loaded_at,
    row_number() OVER (ORDER BY t.transaction_id, t.load_seq, c.load_seq, m.load_seq) AS record_no
FROM card_transactions t, cardholders c, merchants m
WHERE c.customer_id = t.customer_id AND m.merchant_id = t.merchant_id
