-- People with several delivered, paid orders in one place. The mean is rounded in whole numbers.
SELECT customer_unique_id, customer_city, customer_state,
       orders::INT AS total_pedidos,
       round(spend, 2)::DECIMAL(18, 2) AS gasto_total,
       (sign(millionths) * ((abs(millionths) + 5000 * payments) // (10000 * payments))::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS ticket_medio,
       earliest::DATE AS primeira_compra,
       latest::DATE AS ultima_compra,
       date_sub('day', earliest, latest)::INT AS dias_como_cliente,
       CASE WHEN orders >= 5 THEN 'VIP'
            WHEN orders >= 3 THEN 'Recorrente frequente'
            ELSE 'Retornou uma vez'
       END AS classificacao
FROM (SELECT customer_unique_id, customer_city, customer_state,
             count(DISTINCT order_id) AS orders,
             sum(payment_value::DECIMAL(28, 6)) AS spend,
             sum((payment_value * 1e6)::HUGEINT) AS millionths,
             nullif(count(payment_value), 0) AS payments,
             min(data_compra) AS earliest,
             max(data_compra) AS latest
      FROM orders_silver
      JOIN order_customers USING (customer_id)
      JOIN order_payments USING (order_id)
      WHERE status_pedido = 'delivered'
      GROUP BY ALL)
WHERE orders > 1
