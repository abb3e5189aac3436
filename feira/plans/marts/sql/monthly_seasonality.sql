-- The sales mart's orders and revenue per month.
-- Builds on: sales_analytics
SELECT strftime(data_compra, '%Y-%m') AS ano_mes,
       count(DISTINCT id_pedido)::INT AS total_pedidos,
       sum(faturamento_produtos) AS faturamento_estimado
FROM sales_analytics
GROUP BY ALL
