-- DuckDB also knows three-letter aliases such as PST, which are not IANA names.
SELECT DISTINCT name FROM pg_timezone_names()
WHERE name NOT LIKE 'SystemV/%' AND name <> 'Factory' AND (
    length(name) <> 3
    OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET')
)
