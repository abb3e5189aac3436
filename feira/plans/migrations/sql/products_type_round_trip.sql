-- The product measures as doubles and then as 32-bit integers, against the original values.
WITH measures AS (
    UNPIVOT (SELECT coalesce(list(COLUMNS('_(length|g|cm)$')::HUGEINT), []) FROM products_silver)
    ON COLUMNS(*) INTO NAME column_name VALUE v
), stages AS (
    SELECT 'double' AS stage, *, [n::DOUBLE::HUGEINT FOR n IN v] AS w FROM measures
    UNION ALL
    SELECT 'int', *, [TRY_CAST(n::DOUBLE AS INT) FOR n IN v] FROM measures
)
SELECT stage, column_name, len(w) AS row_count,
       len(v) - list_count(v) AS nulls_before, len(w) - list_count(w) AS nulls_after,
       list_sum(v)::DOUBLE AS sum_before, list_sum(w)::DOUBLE AS sum_after,
       len([pair FOR pair IN list_zip(v, w) IF pair[1] IS DISTINCT FROM pair[2]]) AS values_changed,
       values_changed = 0 AS passed
FROM stages
