-- Every purchase of a VIP customer that was followed by 90 days without one.
-- Builds on: purchases
SELECT *
FROM (SELECT customer_unique_id,
             data_compra AS last_purchase,
             (sum(count(*)) OVER history)::INT AS purchases_so_far,
             data_compra + INTERVAL 90 DAYS AS alert_at,
             lead(data_compra) OVER history AS returned_at
      FROM purchases
      GROUP BY customer_unique_id, data_compra
      WINDOW history AS (PARTITION BY customer_unique_id ORDER BY data_compra))
WHERE purchases_so_far >= 5
  AND (returned_at IS NULL OR returned_at > alert_at)
  AND alert_at <= (SELECT max(data_compra) FROM purchases)
