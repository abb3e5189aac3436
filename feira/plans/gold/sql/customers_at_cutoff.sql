-- Everyone who had bought 180 days before the latest purchase, and whether they have since.
-- Builds on: purchases
SELECT customer_unique_id,
       count(*) FILTER (data_compra <= cutoff)::INT AS frequency,
       date_sub('day', max(data_compra) FILTER (data_compra <= cutoff), cutoff) AS recency_days,
       max(data_compra) <= cutoff AS churned
FROM (SELECT *, max(data_compra) OVER () - INTERVAL 180 DAYS AS cutoff FROM purchases)
GROUP BY customer_unique_id, cutoff
HAVING min(data_compra) <= cutoff
