-- The profiles of five columns before and after repeated rows are removed.
-- Builds on: numeric_profile
WITH cleaned (column_name, row_count, filled, total) AS (
    SELECT 'price', count(*), count(price), sum(price) FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL
    SELECT 'freight_value', count(*), count(freight_value), sum(freight_value)
    FROM (SELECT DISTINCT * FROM order_items)
    UNION ALL
    SELECT 'payment_value', count(*), count(payment_value), sum(payment_value)
    FROM (SELECT DISTINCT * FROM order_payments)
    UNION ALL
    SELECT 'review_score', count(*), count(review_score), sum(review_score)
    FROM (SELECT DISTINCT * FROM order_reviews)
    UNION ALL
    SELECT 'product_weight_g', count(*), count(product_weight_g), sum(product_weight_g)
    FROM (SELECT DISTINCT * FROM products_silver)
)
SELECT table_name, column_name,
       p.row_count AS rows_before, c.row_count AS rows_after,
       p.nulls AS nulls_before, c.row_count - filled AS nulls_after,
       p.total AS sum_before, c.total AS sum_after,
       p.mean AS mean_before, c.total / nullif(filled, 0) AS mean_after,
       p.row_count = c.row_count AS passed
FROM numeric_profile p
JOIN cleaned c USING (column_name)
