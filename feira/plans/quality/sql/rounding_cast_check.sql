-- What rounding the amounts to 32-bit integers, halves to even, would do to them.
-- Builds on: numeric_values
SELECT table_name, column_name, len(v) AS row_count,
       len(v) - list_count(v) AS nulls_before, len(v) - list_count(w) AS nulls_after,
       list_sum(v) AS sum_before, list_sum(w)::BIGINT AS sum_after,
       len([pair FOR pair IN list_zip(v, w) IF pair[1] <> pair[2]]) AS values_rounded,
       CASE WHEN nulls_after > nulls_before THEN 'lost'
            WHEN values_rounded > 0 THEN 'rounded'
            ELSE 'identical'
       END AS verdict
FROM (SELECT *, [TRY_CAST(if(abs(n % 1) = 0.5, 2 * round(n / 2), round(n)) AS INT) FOR n IN v] AS w
      FROM numeric_values
      WHERE column_name IN ('price', 'freight_value', 'payment_value'))
