-- The landed records with proper quoting. The lists hold each record's trimmed fields as text, and
-- converted wherever a field has the form of a whole number, a number or a moment.
WITH split AS (
    SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS written
    FROM landing_records
    WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"]*),)+')
)
SELECT record_id, dataset, loaded_at,
       [nullif(trim(if(w LIKE '"%', replace(w[2:-2], '""', '"'), w), ' '), '') FOR w IN written] AS f,
       [if(regexp_full_match(t, '-?\d+'), TRY_CAST(t AS BIGINT), NULL) FOR t IN f] AS wholes,
       [if(regexp_full_match(t, '-?\d+(\.\d+)?') AND isfinite(TRY_CAST(t AS DOUBLE)),
           TRY_CAST(t AS DOUBLE), NULL) FOR t IN f] AS numbers,
       [if(regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND t >= '0001',
           TRY_CAST(t AS TIMESTAMP), NULL) FOR t IN f] AS moments
FROM split
