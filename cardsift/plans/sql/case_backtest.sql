-- uses: payments, newest_cases, playbook_verdicts
WITH covered AS (
    SELECT case_id, fraud_type, detected_at_ts, p.*, decision,
        min(transaction_ts) FILTER (decision = 'AUTO_BLOCK') OVER (PARTITION BY case_id) AS blocked_at
    FROM newest_cases c
    LEFT JOIN payments p
        ON p.customer_id = c.customer_id AND p.transaction_ts BETWEEN c.first_fraud_txn_ts AND c.detected_at_ts
    LEFT JOIN playbook_verdicts v ON v.transaction_id = p.transaction_id
)
SELECT
    case_id, fraud_type, count(transaction_id) AS txn_count, count(decision) AS review_count,
    CASE
        WHEN blocked_at IS NOT NULL THEN 'AUTO_BLOCK'
        WHEN bool_or(decision = 'ESCALATE') THEN 'ESCALATE'
        WHEN review_count > 0 THEN 'DISMISS'
        WHEN txn_count > 0 THEN 'NOT_QUEUED'
        ELSE 'NO_TRANSACTIONS'
    END AS outcome,
    min(transaction_id) FILTER (decision = 'AUTO_BLOCK' AND transaction_ts = blocked_at) AS first_block_id,
    (epoch_us(detected_at_ts) - epoch_us(blocked_at)) // 1000000 AS lead_seconds,
    sum(if(amount_usd > 0 AND authorization_status IS DISTINCT FROM 'DECLINED', amount_usd, 0))
        FILTER (transaction_ts >= blocked_at)::DECIMAL(24, 2) AS preventable_usd
FROM covered
GROUP BY case_id, fraud_type, detected_at_ts, blocked_at
