-- The whole days between a person's purchases, from a window over all of them.
-- Builds on: purchases
SELECT least(place, 5)::INT AS purchase_number,
       count(*) AS gaps,
       count(DISTINCT customer_unique_id) AS customers,
       avg(gap) AS mean_days,
       quantile_cont(gap, 0.5) AS median_days,
       quantile_cont(gap, 0.9) AS p90_days
FROM (SELECT customer_unique_id, row_number() OVER history AS place,
             date_sub('day', lag(data_compra) OVER history, data_compra) AS gap
      FROM purchases
      WINDOW history AS (PARTITION BY customer_unique_id ORDER BY data_compra, order_id))
WHERE place > 1
GROUP BY ALL
