-- uses: newest_transactions
WITH banded AS (
    SELECT *, ifnull(strftime(transaction_ts, '%Y-%m-%d'), 'UNKNOWN') AS txn_date, CASE
        WHEN risk_score IS NULL THEN 'UNSCORED'
        WHEN risk_score < 70 THEN 'APPROVE'
        WHEN risk_score < 95 THEN 'REVIEW'
        ELSE 'DECLINE'
    END AS band
    FROM newest_transactions
)
SELECT
    txn_date, band, count(*) AS txn_count, sum(amount_usd)::DECIMAL(24, 2) AS total_usd,
    count(*) / sum(count(*)) OVER (PARTITION BY txn_date) AS day_share,
    count(*) FILTER (initial_decision IS DISTINCT FROM band) AS off_band_count
FROM banded
GROUP BY txn_date, band
