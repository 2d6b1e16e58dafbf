-- uses: review_times
SELECT
    due_at::DATE AS landing_date, count(*) AS due_count, count(finished_at) AS decided_count,
    count(*) FILTER (started_at IS NULL OR started_at > due_at + INTERVAL 90 SECOND) AS breach_count,
    quantile_cont(latency, 0.5) AS p50_seconds, quantile_cont(latency, 0.95) AS p95_seconds, max(latency) AS max_seconds
FROM (SELECT *, (epoch_us(finished_at) - epoch_us(due_at)) / 1e6 AS latency FROM review_times)
GROUP BY ALL
