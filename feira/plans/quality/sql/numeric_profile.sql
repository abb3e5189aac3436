-- Rows, nulls, sum, mean and range of every numeric silver column.
-- Builds on: numeric_values
SELECT table_name, column_name, len(v) AS row_count, len(v) - list_count(v) AS nulls,
       list_sum(v) AS total, list_avg(v) AS mean, list_min(v) AS minimum, list_max(v) AS maximum
FROM numeric_values
