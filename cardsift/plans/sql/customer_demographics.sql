-- uses: payments
SELECT
    transaction_id, customer_id,
    floor(
        (strftime(transaction_ts, '%Y%m%d')::INTEGER - strftime(date_of_birth, '%Y%m%d')::INTEGER) / 10000
    )::INTEGER AS age_years,
    (transaction_ts::DATE - account_open_date)::INTEGER AS tenure_days,
    (age_years >= 65 OR age_years < 25 AND tenure_days < 365) IS TRUE AS is_atypical
FROM payments
