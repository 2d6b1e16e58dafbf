-- uses: payments, scam_score
WITH scored AS (SELECT s.*, transaction_ts FROM scam_score s JOIN payments USING (transaction_id))
SELECT
    p.transaction_id, p.customer_id, p.transaction_ts, t.transaction_id AS trigger_transaction_id,
    t.transaction_ts + INTERVAL 90 DAY AS watch_until
FROM scored p JOIN scored t
    ON t.customer_id = p.customer_id AND t.is_probable_victim
    AND t.transaction_ts < p.transaction_ts AND p.transaction_ts <= t.transaction_ts + INTERVAL 90 DAY
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY t.transaction_ts DESC, t.transaction_id DESC) = 1
