-- uses: payments
SELECT * FROM (
    SELECT
        transaction_id, merchant_id, merchant_name,
        NOT EXISTS (
            FROM agent_runs r JOIN payments o USING (transaction_id)
            WHERE o.merchant_id = p.merchant_id AND r.finished_at < p.loaded_at
        ) AS is_unanalyzed,
        (transaction_ts < date_trunc('month', registered_date) + INTERVAL 12 MONTH) IS TRUE AS is_new_merchant
    FROM payments p
    WHERE needs_review AND merchant_id IS NOT NULL
)
WHERE is_unanalyzed OR is_new_merchant
