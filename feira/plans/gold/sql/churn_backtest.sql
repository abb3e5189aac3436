-- How many stopped buying, by whether the rules called them VIP and at risk.
-- Builds on: customers_at_cutoff
SELECT frequency >= 5 AS is_vip,
       recency_days > threshold AS at_risk,
       count(*) AS customers,
       count(*) FILTER (churned) AS churned,
       avg(churned::INT) AS churn_rate
FROM (SELECT *, quantile_cont(recency_days, 0.5) OVER () AS threshold FROM customers_at_cutoff)
GROUP BY ALL
