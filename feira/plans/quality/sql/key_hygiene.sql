-- The null, padded, upper-case and short values of every join key.
-- Builds on: join_keys
WITH measured AS (
    SELECT *, [length(trim(k, ' '))::INT FOR k IN keys IF k IS NOT NULL] AS lengths FROM join_keys
), usual AS (
    SELECT DISTINCT ON (table_name, column_name) table_name, column_name, usual_length
    FROM (SELECT table_name, column_name, unnest(lengths) AS usual_length FROM measured)
    GROUP BY table_name, column_name, usual_length
    ORDER BY count(*) DESC, usual_length DESC
)
SELECT table_name, column_name,
       len(keys) AS row_count,
       len(keys) - list_count(keys) AS nulls,
       len([k FOR k IN keys IF k LIKE ' %' OR k LIKE '% ']) AS padded,
       len([k FOR k IN keys IF regexp_matches(k, '[A-Z]')]) AS upper_case,
       usual_length,
       list_min(lengths) AS min_length,
       list_max(lengths) AS max_length,
       len([n FOR n IN lengths IF n < usual_length]) AS too_short
FROM measured
LEFT JOIN usual USING (table_name, column_name)
