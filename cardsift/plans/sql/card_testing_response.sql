-- uses: payments, test_charge_runs
WITH nearby AS (
    SELECT b.transaction_id AS match_id, h.transaction_ts < b.transaction_ts AS is_earlier, h.*
    FROM test_charge_runs b JOIN payments h
        ON h.customer_id = b.customer_id
        AND h.transaction_ts BETWEEN b.transaction_ts - INTERVAL 30 MINUTE AND b.transaction_ts
    WHERE b.is_bust_out
)
SELECT transaction_id, 'FREEZE_CARD' AS action, customer_id, amount_usd FROM nearby WHERE transaction_id = match_id
UNION
SELECT transaction_id, 'REVERSE', customer_id, amount_usd FROM nearby
WHERE is_earlier AND is_small AND authorization_status = 'APPROVED'
UNION
SELECT transaction_id, 'DECLINE', customer_id, amount_usd FROM nearby
WHERE authorization_status = 'PENDING_REVIEW' AND amount_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY amount_usd DESC, transaction_id) = 1
