-- Orders by hour of the day and state.
-- Builds on: mart_orders
SELECT hour(data_compra)::INT AS hora_do_dia, customer_state AS estado_cliente,
       count(*)::INT AS quantidade_pedidos
FROM mart_orders
GROUP BY ALL
