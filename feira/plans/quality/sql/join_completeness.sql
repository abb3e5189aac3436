-- For each relation, the rows of both sides and of their full outer join.
-- Builds on: join_keys
WITH relations (relation, left_table, right_table, column_name) AS (
    VALUES ('orders_customers', 'orders_silver', 'order_customers', 'customer_id'),
           ('orders_items', 'orders_silver', 'order_items', 'order_id'),
           ('orders_payments', 'orders_silver', 'order_payments', 'order_id'),
           ('orders_reviews', 'orders_silver', 'order_reviews', 'order_id'),
           ('items_products', 'order_items', 'products_silver', 'product_id')
), sides AS (
    SELECT relation, table_name = left_table AS is_left, len(keys) AS size, unnest(keys) AS k
    FROM relations
    JOIN join_keys USING (column_name)
    WHERE table_name IN (left_table, right_table)
), pairs AS (
    SELECT relation, l.size AS left_size, r.size AS right_size
    FROM (FROM sides WHERE is_left) l
    FULL JOIN (FROM sides WHERE NOT is_left) r USING (relation, k)
)
SELECT relation,
       coalesce(max(left_size), 0) AS left_rows,
       coalesce(max(right_size), 0) AS right_rows,
       count(left_size + right_size) AS joined_rows,
       count(left_size) FILTER (right_size IS NULL) AS left_unmatched,
       count(right_size) FILTER (left_size IS NULL) AS right_unmatched,
       left_rows = right_rows AND right_rows = joined_rows AS counts_equal,
       left_unmatched + right_unmatched = 0 AS lossless
FROM relations
LEFT JOIN pairs USING (relation)
GROUP BY relation
