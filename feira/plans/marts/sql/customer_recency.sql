-- Each person's last order in the sales mart, and the whole days from it to the mart's latest.
-- Builds on: mart_orders
SELECT customer_unique_id AS id_unico_cliente,
       max(data_compra) AS data_ultima_compra,
       date_sub('day', max(data_compra), max(max(data_compra)) OVER ())::INT AS dias_de_recencia
FROM mart_orders
GROUP BY customer_unique_id
