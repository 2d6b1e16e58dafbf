-- uses: rule_verdicts, newest_cases
SELECT
    transaction_id,
    (row_number() OVER (PARTITION BY transaction_id ORDER BY abs(total_loss_usd - amount_usd), case_id))::INTEGER
        AS case_rank,
    case_id, fraud_type, total_loss_usd,
    abs(total_loss_usd - amount_usd)::DECIMAL(24, 2) AS loss_gap_usd,
    trunc((epoch_us(detected_at_ts) - epoch_us(first_fraud_txn_ts)) / 1000000)::BIGINT AS detection_seconds
FROM rule_verdicts JOIN newest_cases ON fraud_type = CASE pattern_matched
    WHEN 'P-001' THEN 'CARD_TESTING'
    WHEN 'P-002' THEN 'GEOGRAPHIC_ANOMALY'
    WHEN 'P-003' THEN 'ACCOUNT_TAKEOVER'
    WHEN 'P-004' THEN 'CRYPTO_RAMP_FRAUD'
END
WHERE amount_usd IS NOT NULL AND total_loss_usd IS NOT NULL
QUALIFY case_rank <= 3
