-- Sales and delivery figures by month and state, with subtotals.
-- Builds on: mart_orders
SELECT CASE WHEN grouping(ano_mes) = 1 AND grouping(customer_state) = 1 THEN 'all'
            WHEN grouping(ano_mes) = 1 THEN 'state'
            WHEN grouping(customer_state) = 1 THEN 'month'
            ELSE 'month_state'
       END AS level,
       ano_mes,
       customer_state AS uf_cliente,
       count(*) AS orders,
       count(DISTINCT customer_unique_id) AS customers,
       sum(goods) AS revenue,
       count(*) FILTER (situacao_logistica = 'Com Atraso') AS late_orders,
       avg(delivery_days) AS mean_delivery_days
FROM mart_orders
JOIN (SELECT order_id, sum(coalesce(price, 0)) AS goods
      FROM order_items
      GROUP BY order_id) USING (order_id)
GROUP BY CUBE (ano_mes, customer_state)
HAVING count(*) > 0
