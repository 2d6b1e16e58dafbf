WITH runs AS (
    SELECT DISTINCT * REPLACE (ifnull(model, 'UNKNOWN') AS model) FROM agent_runs WHERE finished_at IS NOT NULL
), calls AS (
    SELECT run_id, unnest(tool_calls) AS entry, generate_subscripts(tool_calls, 1) AS place FROM runs
), slowest_calls AS (
    SELECT run_id, entry.tool AS slowest_tool, entry.millis AS slowest_tool_millis
    FROM calls
    WHERE entry.millis IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry.millis DESC, place) = 1
)
SELECT
    model,
    (row_number() OVER (PARTITION BY model ORDER BY finished_at - started_at DESC, run_id))::INTEGER AS run_rank,
    run_id, transaction_id, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    ifnull(len(tool_calls), 0)::INTEGER AS call_count, slowest_tool, slowest_tool_millis
FROM runs LEFT JOIN slowest_calls USING (run_id)
QUALIFY run_rank <= 20
