-- Purchases and exactly counted buyers per month, per year and overall.
-- Builds on: purchases
SELECT period, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers
FROM (SELECT customer_unique_id,
             unnest([strftime(data_compra, '%Y-%m'), strftime(data_compra, '%Y'), 'all']) AS period
      FROM purchases)
GROUP BY period
