-- The values of each join key as one list, nulls included.
SELECT table_name, column_name, coalesce(keys, []) AS keys
FROM (SELECT 'orders_silver', 'order_id', list(order_id) FROM orders_silver
      UNION ALL SELECT 'order_items', 'order_id', list(order_id) FROM order_items
      UNION ALL SELECT 'order_payments', 'order_id', list(order_id) FROM order_payments
      UNION ALL SELECT 'order_reviews', 'order_id', list(order_id) FROM order_reviews
      UNION ALL SELECT 'orders_silver', 'customer_id', list(customer_id) FROM orders_silver
      UNION ALL SELECT 'order_customers', 'customer_id', list(customer_id) FROM order_customers
      UNION ALL SELECT 'order_items', 'product_id', list(product_id) FROM order_items
      UNION ALL SELECT 'products_silver', 'product_id', list(product_id) FROM products_silver
     ) lists (table_name, column_name, keys)
