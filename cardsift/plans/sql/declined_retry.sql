-- uses: payments
SELECT
    p.transaction_id, customer_id, merchant_id, amount_usd,
    count(*) AS prior_declines, max(h.transaction_ts) AS last_declined_ts
FROM payments p JOIN payments h USING (customer_id, merchant_id, amount_usd)
WHERE h.authorization_status = 'DECLINED' AND h.transaction_ts < p.transaction_ts
GROUP BY ALL
