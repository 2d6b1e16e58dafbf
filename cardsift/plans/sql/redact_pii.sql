-- uses: checked_runs, newest_cases, newest_transactions, newest_cardholders
WITH texts AS (
    SELECT 'CASE' AS source, case_id AS source_id, customer_id, root_cause_summary AS text FROM newest_cases
    UNION ALL
    SELECT 'RUN', run_id::VARCHAR, customer_id, justification
    FROM checked_runs LEFT JOIN newest_transactions USING (transaction_id)
    WHERE is_valid
), masked AS (
    SELECT *, regexp_replace(
        regexp_replace(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+', '[EMAIL]', 'g'),
        '\+[0-9]{7,}', '[PHONE]', 'g'
    ) AS without_contacts
    FROM texts
)
SELECT source, source_id, if(
    replace(full_name, ' ', '') <> '',
    regexp_replace(without_contacts, regexp_escape(full_name), '[NAME]', 'gi'),
    without_contacts
) AS redacted_text
FROM masked LEFT JOIN newest_cardholders USING (customer_id)
