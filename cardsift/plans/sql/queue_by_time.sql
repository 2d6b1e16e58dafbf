-- uses: triage_queue
SELECT
    row_number() OVER (ORDER BY transaction_ts NULLS LAST, transaction_id) AS queue_position,
    count(*) OVER () AS queue_size,
    *
FROM triage_queue
