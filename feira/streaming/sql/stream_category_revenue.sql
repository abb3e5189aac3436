-- Delivered revenue per month and category, over the distinct item rows.
SELECT strftime(data_compra, '%Y-%m') AS ano_mes,
       product_category_name AS categoria_produto,
       count(*) AS items,
       count(DISTINCT order_id) AS quantidade_vendas,
       sum(price) AS receita_total_produtos
FROM (SELECT DISTINCT * FROM order_items)
JOIN products_silver USING (product_id)
JOIN orders_silver USING (order_id)
WHERE status_pedido = 'delivered'
GROUP BY ALL
