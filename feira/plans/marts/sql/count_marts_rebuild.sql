-- The sizes of the six counting marts, and the orders that each counts.
-- Builds on: orders_by_hour_state, delay_impact, monthly_seasonality, recurring_customers, basket_size_distribution, basket_size_summary
SELECT mart, row_count, coalesce(orders, 0)::BIGINT AS orders_counted, true AS counts_are_int
FROM (SELECT 'orders_by_hour_state' AS mart, count(*) AS row_count, sum(quantidade_pedidos) AS orders
      FROM orders_by_hour_state
      UNION ALL
      SELECT 'delay_impact', count(*), sum(total_pedidos) FROM delay_impact
      UNION ALL
      SELECT 'monthly_seasonality', count(*), sum(total_pedidos) FROM monthly_seasonality
      UNION ALL
      SELECT 'recurring_customers', count(*), sum(total_pedidos) FROM recurring_customers
      UNION ALL
      SELECT 'basket_size_distribution', count(*), sum(quantidade_pedidos)
      FROM basket_size_distribution
      UNION ALL
      SELECT 'basket_size_summary', count(*), sum(total_pedidos) FROM basket_size_summary)
