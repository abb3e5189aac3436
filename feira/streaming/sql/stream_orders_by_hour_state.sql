-- Dated orders with a customer row, per clock hour and state.
SELECT date_trunc('hour', data_compra) AS hour_start,
       customer_state AS estado_cliente,
       count(*) AS quantidade_pedidos
FROM orders_silver
JOIN order_customers USING (customer_id)
WHERE data_compra IS NOT NULL
GROUP BY ALL
