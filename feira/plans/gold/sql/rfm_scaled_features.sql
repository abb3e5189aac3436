-- The three measures, two of them on a log scale, standardized over all customers.
-- Builds on: rfm_gold_build
SELECT customer_unique_id, recency_days, frequency, monetary,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_samp(r) OVER (), 0), 0) AS z_recency,
       coalesce((f - avg(f) OVER ()) / nullif(stddev_samp(f) OVER (), 0), 0) AS z_frequency,
       coalesce((m - avg(m) OVER ()) / nullif(stddev_samp(m) OVER (), 0), 0) AS z_monetary
FROM (SELECT *, recency_days::DOUBLE AS r, ln(1 + frequency) AS f,
             ln(1 + greatest(monetary, 0)) AS m
      FROM rfm_gold_build)
