-- The payment counts before and after they are narrowed to 32 bits.
-- Builds on: numeric_values
SELECT column_name, len(v) AS rows_before, len(w) AS rows_after,
       len(v) - list_count(v) AS nulls_before, len(w) - list_count(w) AS nulls_after,
       list_sum(v) AS sum_before, list_sum(w)::DOUBLE AS sum_after,
       list_avg(v) AS mean_before, list_avg(w) AS mean_after,
       list_count(v) = list_count(w) AS passed,
       bool_and(list_count(v) = list_count(w)) OVER () AS published
FROM (SELECT *, [TRY_CAST(n AS INT) FOR n IN v] AS w
      FROM numeric_values
      WHERE column_name IN ('payment_sequential', 'payment_installments'))
