-- Each person's mean cart size and goods value. Means are rounded in whole numbers.
SELECT customer_unique_id,
       orders AS total_pedidos,
       items AS total_itens,
       ((200 * items + orders) // (2 * orders) * 0.01)::DECIMAL(18, 2) AS media_itens_por_pedido,
       (sign(millionths) * ((abs(millionths) + 5000 * orders) // (10000 * orders))::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS ticket_medio
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS orders, count(order_item_id) AS items,
             sum((price * 1e6)::HUGEINT) AS millionths
      FROM orders_silver
      JOIN order_customers USING (customer_id)
      JOIN order_items USING (order_id)
      GROUP BY customer_unique_id)
