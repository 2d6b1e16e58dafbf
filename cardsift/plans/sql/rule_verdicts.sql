-- uses: judgements
-- The judged rows of a queue built from everything.
SELECT * FROM judgements WHERE built_at = 4
