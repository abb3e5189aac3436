-- Each person's measures once all payments have arrived.
-- Builds on: rfm_gold_build
SELECT customer_unique_id, last_purchase, frequency, monetary, frequency >= 5 AS is_vip
FROM rfm_gold_build
