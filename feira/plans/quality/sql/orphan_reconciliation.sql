-- The gap between the orders and the sales mart, beside the orders that lack something.
-- Builds on: order_gaps, sales_analytics
SELECT total_orders, mart_orders, total_orders - mart_orders AS gap,
       without_customer, without_item, without_payment,
       without_customer + without_item + without_payment AS summed_orphans,
       distinct_orphans, multiply_missing,
       summed_orphans = gap AS sum_explains_gap
FROM (SELECT count(*) AS total_orders,
             (SELECT count(*) FROM sales_analytics) AS mart_orders,
             count(*) FILTER (no_customer) AS without_customer,
             count(*) FILTER (no_item) AS without_item,
             count(*) FILTER (no_payment) AS without_payment,
             count(*) FILTER (no_customer OR no_item OR no_payment) AS distinct_orphans,
             count(*) FILTER (no_customer::INT + no_item::INT + no_payment::INT > 1)
                 AS multiply_missing
      FROM order_gaps)
