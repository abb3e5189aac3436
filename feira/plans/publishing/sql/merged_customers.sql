-- The silver customers with the landed ones merged in.
-- Builds on: customers_csv_to_silver
SELECT * FROM order_customers ANTI JOIN customers_csv_to_silver USING (customer_id)
UNION ALL
SELECT * FROM customers_csv_to_silver
