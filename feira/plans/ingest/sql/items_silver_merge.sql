-- The silver items with the landed order lines merged in.
-- Builds on: items_csv_to_silver
SELECT *, 'kept' AS origin
FROM order_items ANTI JOIN items_csv_to_silver USING (order_id, order_item_id)
UNION ALL
SELECT *, 'replaced' FROM items_csv_to_silver SEMI JOIN order_items USING (order_id, order_item_id)
UNION ALL
SELECT *, 'added' FROM items_csv_to_silver ANTI JOIN order_items USING (order_id, order_item_id)
