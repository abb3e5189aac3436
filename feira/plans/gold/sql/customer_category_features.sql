-- Each person's item counts by category number, and their favourite category.
-- Builds on: purchases
WITH numbering AS (
    SELECT product_category_name, row_number() OVER (ORDER BY product_category_name)::INT AS number
    FROM products_silver
    WHERE product_category_name IS NOT NULL
    GROUP BY product_category_name
), bought AS (
    SELECT customer_unique_id, product_category_name, coalesce(number, 0) AS number, count(*) AS items
    FROM purchases
    JOIN order_items USING (order_id)
    LEFT JOIN products_silver USING (product_id)
    LEFT JOIN numbering USING (product_category_name)
    GROUP BY ALL
)
SELECT customer_unique_id,
       list(number ORDER BY number) AS category_numbers,
       list(items ORDER BY number) AS item_counts,
       first(product_category_name ORDER BY items DESC, number) FILTER (number > 0) AS top_category
FROM bought
GROUP BY customer_unique_id
