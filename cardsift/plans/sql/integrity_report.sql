WITH cells AS (
    SELECT 'card_transactions' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM card_transactions) ON COLUMNS(*) INTO NAME column_name VALUE text)
    UNION ALL
    SELECT 'cardholders', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM cardholders) ON COLUMNS(*))
    UNION ALL
    SELECT 'merchants', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM merchants) ON COLUMNS(*))
    UNION ALL
    SELECT 'fraud_cases', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM fraud_cases) ON COLUMNS(*))
), counts AS (
    SELECT table_name, column_name, 'duplicate_key' AS check_name, count(*) - count(DISTINCT text) AS bad_rows
    FROM cells
    WHERE table_name || '.' || column_name IN (
        'card_transactions.transaction_id', 'cardholders.customer_id', 'merchants.merchant_id', 'fraud_cases.case_id'
    )
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'orphan', count(*)
    FROM cells
    WHERE column_name = 'customer_id' AND text NOT IN (SELECT customer_id FROM cardholders)
        OR column_name = 'merchant_id' AND text NOT IN (SELECT merchant_id FROM merchants)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'too_long', count(*)
    FROM cells
    WHERE length(text) > CASE
        WHEN column_name IN ('currency', 'mcc_code') THEN 10
        WHEN column_name IN (
            'customer_id', 'merchant_id', 'channel', 'authorization_status', 'initial_decision', 'phone',
            'customer_tier', 'kyc_status', 'risk_tier', 'merchant_risk_rating'
        ) THEN 20
        WHEN column_name IN ('transaction_id', 'case_id', 'resolution') THEN 30
        WHEN column_name IN (
            'ip_address', 'ip_country', 'home_city', 'home_country', 'city', 'country', 'fraud_type'
        ) THEN 50
        WHEN column_name IN ('device_id', 'full_name', 'merchant_category') THEN 100
        WHEN column_name = 'merchant_name' THEN 150
        WHEN column_name = 'email' THEN 255
    END
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'bad_value', count(*)
    FROM cells
    WHERE NOT CASE column_name
        WHEN 'channel' THEN text IN ('CARD_PRESENT', 'ONLINE', 'RECURRING', 'ATM', 'CONTACTLESS')
        WHEN 'authorization_status' THEN text IN ('APPROVED', 'DECLINED', 'PENDING_REVIEW')
        WHEN 'initial_decision' THEN text IN ('APPROVE', 'REVIEW', 'DECLINE')
        WHEN 'risk_score' THEN TRY_CAST(text AS INTEGER) BETWEEN 0 AND 100
        WHEN 'customer_tier' THEN text IN ('STANDARD', 'GOLD', 'PLATINUM')
        WHEN 'kyc_status' THEN text IN ('VERIFIED', 'PENDING', 'FAILED')
        WHEN 'risk_tier' THEN text IN ('LOW', 'MEDIUM', 'HIGH')
        WHEN 'merchant_risk_rating' THEN text IN ('LOW', 'MEDIUM', 'HIGH')
        WHEN 'resolution' THEN text IN ('CHARGEBACK_WON', 'CHARGEBACK_PARTIAL', 'WRITTEN_OFF', 'DISPUTED')
        WHEN 'fraud_type' THEN text IN (
            'CARD_TESTING', 'GEOGRAPHIC_ANOMALY', 'ACCOUNT_TAKEOVER', 'CRYPTO_RAMP_FRAUD',
            'MERCHANT_COLLUSION', 'SYNTHETIC_IDENTITY', 'FIRST_PARTY_FRAUD'
        )
    END
    GROUP BY ALL
)
SELECT * FROM counts WHERE bad_rows > 0
