-- Each seller's outliers and median price.
-- Builds on: fenced_items
SELECT seller_id,
       count(*) AS items,
       count(DISTINCT order_id) AS orders,
       count(price_reason) AS price_outliers,
       count(freight_reason) AS freight_outliers,
       count(motivo_outlier) / count(*) AS outlier_share,
       quantile_cont(price, 0.5) AS median_price
FROM fenced_items
GROUP BY seller_id
