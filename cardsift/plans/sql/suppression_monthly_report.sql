-- uses: payments, travel_suppression, analyst_labels
SELECT
    strftime(transaction_ts, '%Y-%m') AS alert_month,
    count(*) AS alerts,
    count(*) FILTER (outcome = 'SUPPRESS') AS suppressed,
    count(label) AS labeled,
    avg((label = 'DISMISS')::INTEGER) AS fp_rate_before,
    avg((label = 'DISMISS')::INTEGER) FILTER (outcome <> 'SUPPRESS') AS fp_rate_after,
    count(*) FILTER (outcome = 'SUPPRESS' AND label <> 'DISMISS') AS missed_frauds
FROM travel_suppression JOIN payments USING (transaction_id) LEFT JOIN analyst_labels USING (transaction_id)
WHERE needs_review
GROUP BY ALL
