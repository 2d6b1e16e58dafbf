-- The moments at which the loaded tables are looked at. The last one sees everything.
SELECT * FROM (VALUES
    (1, TIMESTAMP '2025-04-01'), (2, TIMESTAMP '2025-07-01'), (3, TIMESTAMP '2025-10-01'), (4, TIMESTAMP 'infinity')
) AS moments(snapshot_no, loaded_before)
