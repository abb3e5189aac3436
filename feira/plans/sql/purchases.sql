-- The dated, standing and paid orders of known people, with the exact amount paid.
SELECT o.*, c.customer_unique_id, c.customer_state, p.paid
FROM orders_silver o
JOIN order_customers c USING (customer_id)
JOIN (SELECT order_id, sum(coalesce(payment_value, 0)::DECIMAL(28, 6)) AS paid
      FROM order_payments
      GROUP BY order_id) p USING (order_id)
WHERE data_compra IS NOT NULL
  AND status_pedido NOT IN ('canceled', 'unavailable')
  AND customer_unique_id IS NOT NULL
