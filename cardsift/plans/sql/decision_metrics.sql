-- uses: checked_runs
WITH valid AS (FROM checked_runs WHERE is_valid), marks AS (
    SELECT 'decision' AS metric, decision AS bucket FROM valid
    UNION ALL SELECT 'pattern', pattern_matched FROM valid
    UNION ALL SELECT 'confidence', (least(confidence // 10, 9) * 10)::VARCHAR FROM valid
    UNION ALL SELECT 'tool', unnest(tools_used) FROM valid
)
SELECT metric, bucket, count(*) AS run_count, count(*) / (SELECT count(*) FROM valid) AS share
FROM marks
GROUP BY metric, bucket
