-- The silver products with the landed ones merged in.
-- Builds on: products_csv_to_silver
SELECT * FROM products_silver ANTI JOIN products_csv_to_silver USING (product_id)
UNION ALL
SELECT * FROM products_csv_to_silver
