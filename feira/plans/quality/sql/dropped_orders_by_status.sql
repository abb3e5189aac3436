-- The orders that the sales mart leaves out, with the money that they hold.
-- Builds on: order_gaps
SELECT status_pedido, no_customer, no_item, no_payment,
       count(*) AS orders,
       coalesce(sum((SELECT sum(price) FROM order_items i WHERE i.order_id = g.order_id)), 0)
           AS goods_value,
       coalesce(sum((SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = g.order_id)), 0)
           AS paid_value
FROM order_gaps g
WHERE no_customer OR no_item OR no_payment
GROUP BY status_pedido, no_customer, no_item, no_payment
