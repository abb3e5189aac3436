-- Scores from 1 to 5, from a full ranking on each measure.
-- Builds on: rfm_gold_build
SELECT customer_unique_id, recency_days, frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code
FROM rfm_gold_build
