-- The VIP customers who have stayed away longer than the median, numbered by spend.
-- Builds on: rfm_gold_build
SELECT customer_unique_id, recency_days, frequency, monetary, threshold_days,
       row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS priority
FROM (SELECT *, quantile_cont(recency_days, 0.5) OVER () AS threshold_days FROM rfm_gold_build)
WHERE frequency >= 5 AND recency_days > threshold_days
