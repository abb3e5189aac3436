-- The stored sales mart holds what the view shows.
-- Builds on: sales_analytics
SELECT * FROM sales_analytics
