"""What some corpus jobs return, stated a second time as plain DuckDB SQL. The tests compare the two."""

_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES_SQL = f"""
SELECT
    doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_SQL} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), ahead AS (
    SELECT
        doc_id, number, list(number) OVER down AS numbers, list(line) OVER down AS texts,
        list(len(regexp_extract_all(line, '[^\x20\x09-\x0D]+'))) OVER down AS words
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW down AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, numbers[size] AS last_number, texts[:size] AS run
    FROM ahead, (VALUES (1), (2), (3)) sizes(size)
    WHERE size <= len(numbers) AND (size = 3 OR list_sum(words[:size]) >= 3)
), repeats AS (
    FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1
), judged AS (
    SELECT *, EXISTS (FROM repeats r WHERE r.doc_id = l.doc_id AND l.number BETWEEN r.number AND r.last_number) AS goes
    FROM lines l
)
SELECT
    doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
    count(line) AS n_lines, count(line) FILTER (goes) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (
        SELECT doc_id, words, unnest(range(1, greatest(len(words) - 2, 2))) AS start
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
        WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
