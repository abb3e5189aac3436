-- Each key without an order, compared with every key of the orders that begins alike.
WITH known AS (
    SELECT 'order_id' AS kind, order_id AS candidate FROM orders_silver
    UNION SELECT 'customer_id', customer_id FROM orders_silver WHERE customer_id IS NOT NULL
), orphans AS (
    SELECT table_name, kind, orphan_key, count(*) AS row_count
    FROM (SELECT 'order_items', 'order_id', order_id FROM order_items
          UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments
          UNION ALL SELECT 'order_customers', 'customer_id', customer_id FROM order_customers
         ) used (table_name, kind, orphan_key)
    WHERE NOT EXISTS (FROM known WHERE known.kind = used.kind AND candidate = orphan_key)
    GROUP BY ALL
), tested AS (
    SELECT table_name, orphan_key, row_count, candidate,
           CASE WHEN trim(orphan_key, ' ') = trim(candidate, ' ') THEN 1
                WHEN lower(trim(orphan_key, ' ')) = lower(trim(candidate, ' ')) THEN 2
                WHEN length(trim(orphan_key, ' ')) >= 16
                     AND starts_with(lower(trim(candidate, ' ')), lower(trim(orphan_key, ' '))) THEN 3
                ELSE 4
           END AS test
    FROM orphans
    LEFT JOIN known ON known.kind = orphans.kind
                   AND lower(trim(candidate, ' '))[:16] = lower(trim(orphan_key, ' '))[:16]
    QUALIFY test = min(test) OVER (PARTITION BY table_name, orphan_key)
)
SELECT table_name, orphan_key, row_count,
       ['spaces', 'case', 'truncated', 'unknown'][test] AS cause,
       count(*) FILTER (test < 4) AS candidates,
       if(candidates = 1, min(candidate), NULL) AS repaired_key
FROM tested
GROUP BY table_name, orphan_key, row_count, test
