-- The sizes of the seven marts over the item table's numbers.
-- Builds on: item_outliers, cart_profile, cart_average, order_multi_item, freight_share, category_revenue, product_price_distribution
SELECT 'item_outliers' AS mart, count(*) AS row_count FROM item_outliers
UNION ALL SELECT 'cart_profile', count(*) FROM cart_profile
UNION ALL SELECT 'cart_average', count(*) FROM cart_average
UNION ALL SELECT 'order_multi_item', count(*) FROM order_multi_item
UNION ALL SELECT 'freight_share', count(*) FROM freight_share
UNION ALL SELECT 'category_revenue', count(*) FROM category_revenue
UNION ALL SELECT 'product_price_distribution', count(*) FROM product_price_distribution
