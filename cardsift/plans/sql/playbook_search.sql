-- uses: newest_cases
WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, body AS text FROM playbook_docs
    UNION ALL
    SELECT false, case_id, root_cause_summary FROM newest_cases
), words AS (
    SELECT is_doc, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term FROM texts
), rarity AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM playbook_docs)) / (1 + count(DISTINCT id))) AS idf
    FROM words
    WHERE is_doc
    GROUP BY term
), weights AS (
    SELECT is_doc, id, term, count(*) * idf AS weight FROM words JOIN rarity USING (term) GROUP BY is_doc, id, term, idf
), units AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY is_doc, id)) AS unit FROM weights
), scores AS (
    SELECT c.id AS case_id, d.id AS doc_id, sum(c.unit * d.unit) AS score
    FROM units c JOIN units d USING (term)
    WHERE d.is_doc AND NOT c.is_doc
    GROUP BY ALL
)
SELECT
    case_id, (row_number() OVER (PARTITION BY case_id ORDER BY round(score, 9) DESC, doc_id))::INTEGER AS doc_rank,
    doc_id, pattern_id, score
FROM scores JOIN playbook_docs USING (doc_id)
QUALIFY doc_rank <= 3
