-- Delivered revenue per category, with and without the outliers.
-- Builds on: fenced_items
SELECT product_category_name AS categoria_produto,
       count(*) AS items,
       count(motivo_outlier) AS outlier_items,
       sum(price) AS revenue,
       sum(price) FILTER (motivo_outlier IS NULL) AS clean_revenue,
       avg(price) FILTER (motivo_outlier IS NULL) AS clean_mean_price
FROM fenced_items
JOIN products_silver USING (product_id)
JOIN orders_silver USING (order_id)
WHERE status_pedido = 'delivered'
GROUP BY product_category_name
