-- uses: playbook_verdicts, payments, card_testing_response
WITH steps(pattern_matched, step_no, action, priority, upon, only_after) AS (VALUES
    ('P-001', 1, 'DECLINE', 'IMMEDIATE', 'DECLINE', NULL),
    ('P-001', 2, 'FREEZE_CARD', 'IMMEDIATE', 'FREEZE_CARD', NULL),
    ('P-001', 3, 'REPLACE_CARD', 'NORMAL', 'FREEZE_CARD', NULL),
    ('P-001', 4, 'REVERSE', 'NORMAL', 'REVERSE', NULL),
    ('P-001', 5, 'NOTIFY_BY_MOBILE', 'HIGH', 'FREEZE_CARD', NULL),
    ('P-001', 6, 'ESCALATE', 'HIGH', 'FREEZE_CARD', NULL),
    ('P-002', 1, 'DECLINE', 'IMMEDIATE', 'PENDING_REVIEW', NULL),
    ('P-002', 2, 'RECALL_CHARGE', 'HIGH', 'APPROVED', NULL),
    ('P-002', 3, 'BLOCK_CARD', 'IMMEDIATE', NULL, NULL),
    ('P-002', 4, 'VERIFY_LOCATION', 'HIGH', NULL, NULL),
    ('P-002', 5, 'OPEN_CASE', 'NORMAL', NULL, 'FRAUD_VERIFIED'),
    ('P-002', 6, 'REPORT_SUSPICIOUS_ACTIVITY', 'NORMAL', NULL, 'FRAUD_VERIFIED'),
    ('P-002', 7, 'REQUEST_MERCHANT_RECORD', 'NORMAL', NULL, 'FRAUD_VERIFIED'),
    ('P-002', 8, 'REPLACE_CARD', 'NORMAL', NULL, NULL),
    ('P-003', 1, 'DECLINE', 'IMMEDIATE', 'PENDING_REVIEW', NULL),
    ('P-003', 2, 'END_SESSIONS', 'IMMEDIATE', NULL, NULL),
    ('P-003', 3, 'REAUTHENTICATE_BY_CALLBACK', 'HIGH', NULL, NULL),
    ('P-003', 4, 'NOTIFY_BY_VOICE', 'HIGH', NULL, NULL),
    ('P-003', 5, 'OPEN_CASE', 'NORMAL', NULL, NULL),
    ('P-004', 1, 'SHOW_SCAM_WARNING', 'IMMEDIATE', NULL, NULL),
    ('P-004', 2, 'CALL_CUSTOMER', 'HIGH', NULL, NULL),
    ('P-004', 3, 'SEND_REPORTING_HELP', 'NORMAL', NULL, NULL),
    ('P-004', 4, 'FLAG_SCAM_VICTIM', 'NORMAL', NULL, NULL),
    ('P-005', 1, 'APPROVE', 'IMMEDIATE', 'PENDING_REVIEW', NULL)
), occasions AS (
    SELECT transaction_id, pattern_matched, authorization_status AS occasion
    FROM playbook_verdicts JOIN payments USING (transaction_id)
    WHERE pattern_matched <> 'P-001'
    UNION ALL
    SELECT transaction_id, 'P-001', action FROM card_testing_response
)
SELECT
    transaction_id, customer_id, pattern_matched, step_no, action, priority,
    transaction_ts + to_hours(CASE priority WHEN 'IMMEDIATE' THEN 0 WHEN 'HIGH' THEN 1 ELSE 24 END) AS due_at,
    only_after
FROM occasions JOIN steps USING (pattern_matched) JOIN payments USING (transaction_id)
WHERE upon IS NULL OR upon = occasion
