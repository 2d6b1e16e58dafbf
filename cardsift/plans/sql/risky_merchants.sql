-- uses: newest_merchants
SELECT
    merchant_id, mcc_code, country,
    (mcc_code IN ('5815', '5816') AND country IN ('CY', 'MT', 'IM', 'GI')) IS TRUE AS is_offshore_digital,
    (chargeback_rate_pct > 1 AND registered_date >= DATE '2025-02-01') IS TRUE AS is_young_high_chargeback,
    (mcc_code = '5816' AND country IN ('BN', 'ID', 'KH', 'LA', 'MM', 'MY', 'PH', 'SG', 'TH', 'TL', 'VN')) IS TRUE
        AS is_asian_game_topup
FROM newest_merchants
WHERE is_offshore_digital OR is_young_high_chargeback OR is_asian_game_topup
