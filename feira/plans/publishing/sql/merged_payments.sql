-- The silver payments with the landed ones merged in.
-- Builds on: payments_csv_to_silver
SELECT * FROM order_payments ANTI JOIN payments_csv_to_silver USING (order_id, payment_sequential)
UNION ALL
SELECT * FROM payments_csv_to_silver
