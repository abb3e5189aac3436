-- The stored type, the policy's type and the nulls of every silver column.
WITH described (table_name, names, facts) AS (
    SELECT 'orders_silver', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*))]
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*) - count(COLUMNS(*))) FROM orders_silver)
    UNION ALL
    SELECT 'order_customers', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*))]
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*) - count(COLUMNS(*))) FROM order_customers)
    UNION ALL
    SELECT 'order_items', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*))]
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*) - count(COLUMNS(*))) FROM order_items)
    UNION ALL
    SELECT 'order_payments', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*))]
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*) - count(COLUMNS(*))) FROM order_payments)
    UNION ALL
    SELECT 'order_reviews', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*))]
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*) - count(COLUMNS(*))) FROM order_reviews)
    UNION ALL
    SELECT 'products_silver', [UNPACK(alias(COLUMNS(*)))], [UNPACK(COLUMNS(*))]
    FROM (SELECT (typeof(min(COLUMNS(*))), count(*) - count(COLUMNS(*))) FROM products_silver)
)
SELECT table_name, column_name, place::INT AS position,
       CASE fact[1] WHEN 'VARCHAR' THEN 'string'
                    WHEN 'INTEGER' THEN 'int'
                    WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                    ELSE lower(fact[1])
       END AS data_type,
       CASE WHEN regexp_matches(column_name, '_(sequential|installments|length|g|cm)$') THEN 'int'
            WHEN column_name = 'review_score' THEN 'smallint'
            WHEN column_name IN ('order_item_id', 'price', 'freight_value', 'payment_value')
            THEN 'double'
            WHEN regexp_matches(column_name, '^(data|prazo)_|_(date|timestamp|at)$')
            THEN 'timestamp_ntz'
            ELSE 'string'
       END AS target_type,
       data_type = target_type AS conforms,
       fact[2] AS nulls
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place,
             unnest(facts) AS fact
      FROM described)
