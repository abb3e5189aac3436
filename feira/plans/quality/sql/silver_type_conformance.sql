-- The values that the move to the policy's type would harm, for tables that have the declared types.
-- Builds on: type_inventory_export, numeric_values
WITH sizes (table_name, row_count) AS (
    SELECT 'orders_silver', count(*) FROM orders_silver
    UNION SELECT 'order_customers', count(*) FROM order_customers
    UNION SELECT table_name, len(v) FROM numeric_values
), harmed AS (
    SELECT table_name, column_name, data_type, target_type, row_count,
           if(target_type = 'int', len([n FOR n IN v IF n < -2147483648 OR n > 2147483647]), 0) AS lost,
           if(column_name = 'order_item_id',
              (SELECT count(*) FROM order_items WHERE order_item_id::DOUBLE::HUGEINT <> order_item_id),
              0) AS altered
    FROM type_inventory_export
    JOIN sizes USING (table_name)
    LEFT JOIN numeric_values USING (table_name, column_name)
)
SELECT *, lost + altered = 0 AS safe FROM harmed
