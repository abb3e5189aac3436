-- Orders by status and punctuality.
-- Builds on: mart_orders
SELECT status_pedido, situacao_logistica, count(*)::INT AS total_pedidos
FROM mart_orders
GROUP BY ALL
