-- Each paid order's catalogued items and totals.
SELECT order_id, customer_id, customer_unique_id, status_pedido, data_compra,
       count(order_item_id) AS total_items,
       count(DISTINCT product_id) AS unique_products,
       coalesce(sum(price), 0) AS total_produtos,
       coalesce(sum(freight_value), 0) AS total_frete,
       coalesce(paid, 0) AS valor_total_gasto,
       count(order_item_id) > 1 AS has_multiple_items
FROM orders_silver
JOIN order_customers USING (customer_id)
JOIN order_items USING (order_id)
JOIN products_silver USING (product_id)
JOIN (SELECT order_id, sum(payment_value) AS paid
      FROM order_payments
      GROUP BY order_id) USING (order_id)
GROUP BY ALL
