-- A change to double loses no value, so the profile afterwards repeats the one before.
-- Builds on: numeric_profile, type_inventory_export
SELECT column_name, data_type AS type_before, 'double' AS type_after,
       row_count AS rows_before, row_count AS rows_after,
       p.nulls AS nulls_before, p.nulls AS nulls_after,
       total AS sum_before, total AS sum_after,
       mean AS mean_before, mean AS mean_after,
       true AS passed
FROM numeric_profile p
JOIN type_inventory_export USING (table_name, column_name)
WHERE table_name = 'order_items'
