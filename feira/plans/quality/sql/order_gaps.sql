-- Every order with what it lacks.
SELECT order_id, status_pedido,
       NOT EXISTS (FROM order_customers c WHERE c.customer_id = o.customer_id) AS no_customer,
       NOT EXISTS (FROM order_items i WHERE i.order_id = o.order_id) AS no_item,
       NOT EXISTS (FROM order_payments p WHERE p.order_id = o.order_id) AS no_payment
FROM orders_silver o
