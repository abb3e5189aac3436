-- The number and percentage of orders with each number of item rows.
WITH baskets AS (SELECT count(*) AS size, count(*) OVER () AS orders FROM order_items GROUP BY order_id)
SELECT size::INT AS quantidade_itens,
       count(*)::INT AS quantidade_pedidos,
       ((20000 * count(*) + orders) // (2 * orders) * 0.01)::DECIMAL(18, 2) AS percentual
FROM baskets
GROUP BY size, orders
