-- Each agent run once, with the first check that its response fails, or else the response's fields.
WITH runs AS (
    -- DuckDB also reads trailing commas and non-finite numbers, so these are sought outside the strings.
    SELECT DISTINCT *, regexp_replace(response, '"(?:[^"\\]|\\.)*"', '""', 'g') AS outline FROM agent_runs
), objects AS (
    SELECT *, CASE
        WHEN json_valid(response) AND regexp_matches(outline, '^\s*\{')
            AND NOT regexp_matches(outline, '(?i),\s*[\]}]|nan|inf')
        THEN response
    END AS body
    FROM runs
), checked AS (
    SELECT *, json_extract_string(body, '$.tools_used[*]') AS tools, CASE
        WHEN body IS NULL THEN 'NOT_OBJECT'
        WHEN list_sort(json_keys(body)) <> ['confidence', 'decision', 'justification', 'pattern_matched', 'tools_used']
            THEN 'KEYS'
        WHEN ((body ->> 'decision') IN ('AUTO_BLOCK', 'ESCALATE', 'DISMISS')) IS NOT TRUE THEN 'DECISION'
        WHEN json_type(body, 'confidence') NOT IN ('BIGINT', 'UBIGINT')
            OR TRY_CAST(body ->> 'confidence' AS HUGEINT) NOT BETWEEN 0 AND 100 THEN 'CONFIDENCE'
        WHEN regexp_full_match(body ->> 'pattern_matched', 'P-00[1-5]|NONE') IS NOT TRUE THEN 'PATTERN'
        WHEN json_type(body, 'justification') <> 'VARCHAR' OR length(body ->> 'justification') NOT BETWEEN 1 AND 1500
            THEN 'JUSTIFICATION'
        WHEN json_type(body, 'tools_used') <> 'ARRAY' OR list_unique(tools) <> len(tools)
            OR NOT list_has_all(['VARCHAR'], json_type(body, '$.tools_used[*]')) THEN 'TOOLS'
    END AS error
    FROM objects
)
SELECT
    run_id, transaction_id, ifnull(model, 'UNKNOWN') AS model, finished_at, cost_usd, error IS NULL AS is_valid, error,
    if(is_valid, body ->> 'decision', NULL) AS decision,
    if(is_valid, body ->> 'confidence', NULL)::INTEGER AS confidence,
    if(is_valid, body ->> 'pattern_matched', NULL) AS pattern_matched,
    if(is_valid, body ->> 'justification', NULL) AS justification,
    if(is_valid, tools, NULL) AS tools_used,
    if(decision = 'AUTO_BLOCK' AND confidence < 90, 'ESCALATE', decision) AS effective_decision
FROM checked
