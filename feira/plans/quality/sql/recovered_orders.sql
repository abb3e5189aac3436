-- The orders that only become complete when every clear repair of a key is applied.
-- Builds on: orphan_key_repair, order_gaps
WITH items AS (
    SELECT coalesce(repaired_key, order_id) AS order_id, sum(price::DECIMAL(28, 6)) AS goods
    FROM order_items
    LEFT JOIN orphan_key_repair ON table_name = 'order_items' AND orphan_key = order_id
    GROUP BY 1
), payments AS (
    SELECT coalesce(repaired_key, order_id) AS order_id, sum(payment_value::DECIMAL(28, 6)) AS paid
    FROM order_payments
    LEFT JOIN orphan_key_repair ON table_name = 'order_payments' AND orphan_key = order_id
    GROUP BY 1
), customers AS (
    SELECT DISTINCT coalesce(repaired_key, customer_id) AS customer_id
    FROM order_customers
    LEFT JOIN orphan_key_repair ON table_name = 'order_customers' AND orphan_key = customer_id
)
SELECT order_id, o.status_pedido,
       no_customer AS lacked_customer, no_item AS lacked_items, no_payment AS lacked_payments,
       round(goods, 2)::DECIMAL(18, 2) AS goods,
       round(paid, 2)::DECIMAL(18, 2) AS paid
FROM orders_silver o
JOIN order_gaps USING (order_id)
JOIN items USING (order_id)
JOIN payments USING (order_id)
JOIN customers USING (customer_id)
WHERE no_customer OR no_item OR no_payment
