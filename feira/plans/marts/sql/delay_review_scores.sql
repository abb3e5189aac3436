-- Cancellations and each order's last valid review score, by punctuality.
-- Builds on: mart_orders
SELECT situacao_logistica,
       count(*) AS orders,
       count(*) FILTER (status_pedido = 'canceled') AS canceled,
       count(review_score) AS reviewed,
       count(*) FILTER (review_score IN (1, 2)) AS low_scores,
       avg(review_score) AS mean_score
FROM mart_orders
LEFT JOIN (SELECT DISTINCT ON (order_id) order_id, review_score
           FROM order_reviews
           WHERE review_score BETWEEN 1 AND 5
           ORDER BY order_id, updated_at DESC NULLS LAST, review_score) USING (order_id)
GROUP BY situacao_logistica
