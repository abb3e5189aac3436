-- The values of each numeric silver column as one list, nulls included.
WITH lists AS (
    SELECT 'order_items' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS('order_item_id|price|freight_value')::DOUBLE), [])
                   FROM order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_payments', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS('sequential|installments|value')::DOUBLE), [])
                   FROM order_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_reviews', 'review_score', coalesce(list(review_score::DOUBLE), []) FROM order_reviews
    UNION ALL
    SELECT 'products_silver', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS('_(length|g|cm)$')::DOUBLE), [])
                   FROM products_silver) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value AS v FROM lists
