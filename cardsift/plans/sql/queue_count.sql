-- uses: triage_queue
SELECT count(*) AS queue_size FROM triage_queue
