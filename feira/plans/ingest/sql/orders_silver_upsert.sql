-- The silver orders with each order's latest good change merged in.
-- Builds on: orders_raw_to_silver
SELECT fed.*,
       CASE WHEN kept.order_id IS NULL THEN 'inserted'
            WHEN fed IS DISTINCT FROM kept THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM orders_raw_to_silver fed
LEFT JOIN orders_silver kept ON kept.order_id = fed.order_id
UNION ALL
SELECT *, 'unchanged' FROM orders_silver ANTI JOIN orders_raw_to_silver USING (order_id)
