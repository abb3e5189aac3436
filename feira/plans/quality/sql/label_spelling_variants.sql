-- The spellings that differ from a more frequent one only in case, spaces or accents.
WITH written (column_name, spelling) AS (
    SELECT 'status_pedido', status_pedido FROM orders_silver
    UNION ALL SELECT 'customer_city', customer_city FROM order_customers
    UNION ALL SELECT 'customer_state', customer_state FROM order_customers
    UNION ALL SELECT 'payment_type', payment_type FROM order_payments
    UNION ALL SELECT 'product_category_name', product_category_name FROM products_silver
)
SELECT column_name,
       strip_accents(lower(trim(regexp_replace(spelling, '[\s\v\pZ]+', ' ', 'g')))) AS label,
       spelling,
       uses AS row_count,
       first(spelling) OVER by_use AS usual_spelling,
       first(uses) OVER by_use AS usual_rows
FROM (SELECT column_name, spelling, count(*) AS uses FROM written GROUP BY ALL)
WINDOW by_use AS (PARTITION BY column_name, label ORDER BY uses DESC, spelling)
QUALIFY spelling <> usual_spelling
