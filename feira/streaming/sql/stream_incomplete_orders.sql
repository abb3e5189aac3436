-- Every order id that lacks its order row, its customer, its items or its payments.
SELECT order_id,
       coalesce(ordered, false) AS has_order,
       coalesce(customer_id IN (SELECT customer_id FROM order_customers), false) AS has_customer,
       coalesce(items, 0) AS item_rows,
       coalesce(payments, 0) AS payment_rows,
       coalesce(paid, 0) AS paid_value
FROM (SELECT order_id, customer_id, true AS ordered FROM orders_silver)
FULL JOIN (SELECT order_id, count(*) AS items FROM order_items GROUP BY ALL) USING (order_id)
FULL JOIN (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid
           FROM order_payments
           GROUP BY ALL) USING (order_id)
WHERE items IS NULL OR payments IS NULL
   OR NOT coalesce(customer_id IN (SELECT customer_id FROM order_customers), false)
