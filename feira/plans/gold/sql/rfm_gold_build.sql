-- Each person's recency, frequency and spend.
-- Builds on: purchases
SELECT customer_unique_id,
       min(data_compra) AS first_purchase,
       max(data_compra) AS last_purchase,
       max(max(data_compra)) OVER () AS reference_time,
       date_sub('day', last_purchase, reference_time)::INT AS recency_days,
       count(*)::INT AS frequency,
       TRY_CAST(round(sum(paid), 2) AS DECIMAL(18, 2)) AS monetary
FROM purchases
GROUP BY customer_unique_id
