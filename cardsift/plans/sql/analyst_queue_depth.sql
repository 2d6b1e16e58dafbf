-- uses: review_times, checked_runs
WITH waits AS (
    SELECT
        due_at,
        (SELECT min(reviewed_at) FROM analyst_verdicts v WHERE v.transaction_id = t.transaction_id) AS reviewed_at,
        (
            SELECT min(r.finished_at) FROM checked_runs r
            WHERE r.transaction_id = t.transaction_id AND effective_decision IN ('AUTO_BLOCK', 'DISMISS')
        ) AS settled_at
    FROM review_times t
), days AS (
    SELECT due_at::DATE AS queue_date, count(*) AS arrivals FROM waits GROUP BY ALL
), overlaps_by_day AS (
    SELECT
        queue_date, arrivals, epoch_us(greatest(due_at, queue_date)) AS since,
        epoch_us(least(reviewed_at, queue_date + INTERVAL 1 DAY)) AS manual_until,
        epoch_us(least(reviewed_at, settled_at, queue_date + INTERVAL 1 DAY)) AS assisted_until
    FROM days, waits
), totals AS (
    SELECT
        queue_date, arrivals,
        sum(greatest(manual_until - since, 0)) AS manual, sum(greatest(assisted_until - since, 0)) AS assisted
    FROM overlaps_by_day
    GROUP BY ALL
)
SELECT
    queue_date, arrivals, manual / 86400e6 AS manual_depth, assisted / 86400e6 AS assisted_depth,
    (manual - assisted) / nullif(manual, 0) AS reduction, manual > 0 AND 10 * assisted <= 4 * manual AS meets_goal
FROM totals
