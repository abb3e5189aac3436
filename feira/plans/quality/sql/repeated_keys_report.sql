-- Per table, the repeated rows and the keys with conflicting rows.
WITH keys (table_name, copies, variants) AS (
    SELECT 'order_items', count(*), count(DISTINCT t)
    FROM order_items t GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'order_payments', count(*), count(DISTINCT t)
    FROM order_payments t GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'order_reviews', count(*), count(DISTINCT t)
    FROM order_reviews t GROUP BY review_id, order_id
    UNION ALL
    SELECT 'order_customers', count(*), count(DISTINCT t)
    FROM order_customers t GROUP BY lower(trim(customer_id, ' '))
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
       count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (variants > 1) AS conflicting_keys,
       coalesce(max(copies), 0) AS most_rows_per_key
FROM (VALUES ('order_items'), ('order_payments'), ('order_reviews'), ('order_customers')
     ) checked (table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
