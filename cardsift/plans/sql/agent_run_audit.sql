-- uses: checked_runs, merchant_check_list, travel_suppression
WITH seen AS (
    SELECT
        run_id, customer_id, amount_usd, risk_score,
        ifnull([call.tool FOR call IN tool_calls IF call.tool IS NOT NULL], []) AS trace
    FROM agent_runs r LEFT JOIN card_transactions t ON t.transaction_id = r.transaction_id AND loaded_at <= started_at
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY load_seq DESC) = 1
)
SELECT
    run_id, transaction_id, customer_id, amount_usd, risk_score, ifnull(array_to_string(trace, ','), '') AS tool_trace,
    decision, confidence, pattern_matched,
    concat_ws(
        ',',
        if(is_valid, NULL, 'INVALID_RESPONSE'),
        if('transaction_history_analyst' IN trace, NULL, 'NO_HISTORY'),
        if('fraud_pattern_search' IN trace, NULL, 'NO_POLICY_SEARCH'),
        if(
            'web_search' NOT IN trace AND transaction_id IN (SELECT transaction_id FROM merchant_check_list),
            'NO_REPUTATION_CHECK', NULL
        ),
        if(
            pattern_matched = 'P-002' AND decision <> 'DISMISS'
                AND transaction_id IN (SELECT transaction_id FROM travel_suppression WHERE outcome = 'SUPPRESS'),
            'SUPPRESSION_IGNORED', NULL
        ),
        if(decision = 'AUTO_BLOCK' AND confidence < 90, 'WEAK_BLOCK', NULL),
        if(
            decision = 'AUTO_BLOCK' AND 'block_card' NOT IN trace
                OR decision = 'ESCALATE' AND 'notify_analyst' NOT IN trace,
            'NO_ACTION', NULL
        ),
        if(NOT (list_has_all(tools_used, trace) AND list_has_all(trace, tools_used)), 'TOOLS_MISREPORTED', NULL)
    ) AS breaches
FROM seen JOIN checked_runs USING (run_id)
