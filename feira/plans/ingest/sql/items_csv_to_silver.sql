-- The last good record of each order line.
-- Builds on: landed_fields
SELECT DISTINCT ON (order_id, order_item_id)
       lower(f[1]) AS order_id, wholes[2] AS order_item_id, lower(f[3]) AS product_id,
       lower(f[4]) AS seller_id, moments[5] AS shipping_limit_date, numbers[6] AS price,
       numbers[7] AS freight_value
FROM landed_fields
WHERE dataset = 'items' AND len(f) = 7
  AND order_id IS NOT NULL AND order_item_id IS NOT NULL
  AND (f[5] IS NULL) = (shipping_limit_date IS NULL)
  AND list_count(f[6:7]) = list_count(numbers[6:7])
ORDER BY loaded_at DESC, record_id DESC
