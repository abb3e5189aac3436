-- The people of each first-purchase month who buy in each later month.
-- Builds on: purchases
WITH dated AS (
    SELECT customer_unique_id, data_compra,
           date_trunc('month', min(data_compra) OVER (PARTITION BY customer_unique_id)) AS first_month
    FROM purchases
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       date_diff('month', first_month, data_compra)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers,
       cohort_size,
       count(DISTINCT customer_unique_id) / cohort_size AS retention
FROM dated
JOIN (SELECT first_month, count(DISTINCT customer_unique_id) AS cohort_size
      FROM dated
      GROUP BY first_month) USING (first_month)
GROUP BY cohort, months_since, cohort_size
