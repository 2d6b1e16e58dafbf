-- uses: review_times, checked_runs
WITH checks AS (
    SELECT date_trunc('hour', due_at) + INTERVAL 1 HOUR AS check_ts FROM review_times
    UNION
    SELECT date_trunc('hour', finished_at) + INTERVAL 1 HOUR FROM agent_runs WHERE finished_at IS NOT NULL
), measured AS (
    SELECT check_ts, (
        SELECT count(*) FROM review_times
        WHERE due_at < check_ts - INTERVAL 5 MINUTE AND (finished_at < check_ts) IS NOT TRUE
    ) AS backlog, (
        SELECT median(confidence::DOUBLE) FROM checked_runs
        WHERE decision = 'AUTO_BLOCK' AND date_trunc('hour', finished_at) + INTERVAL 1 HOUR = check_ts
    ) AS median_block_confidence
    FROM checks
)
SELECT
    check_ts, backlog, backlog > 0 AS backlog_alert, median_block_confidence,
    (median_block_confidence < 92) IS TRUE AS confidence_alert
FROM measured
