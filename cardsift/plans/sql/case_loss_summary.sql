-- uses: newest_cases
SELECT
    ifnull(fraud_type, 'UNKNOWN') AS fraud_type,
    count(*) AS case_count,
    ifnull(sum(total_loss_usd), 0)::DECIMAL(24, 2) AS loss_usd,
    ifnull(sum(total_loss_usd) FILTER (resolution = 'WRITTEN_OFF'), 0)::DECIMAL(24, 2) AS written_off_usd,
    ifnull(sum(num_fraudulent_txns), 0)::BIGINT AS fraudulent_txns,
    median((epoch_us(detected_at_ts) - epoch_us(first_fraud_txn_ts)) / 3600e6)
        FILTER (detected_at_ts >= first_fraud_txn_ts) AS median_detection_hours
FROM newest_cases
GROUP BY 1
