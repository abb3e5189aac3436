-- People whose orders or spend differ between keys as written and cleaned keys.
WITH as_written AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
           sum(payment_value::DECIMAL(28, 6)) AS paid
    FROM orders_silver
    JOIN order_customers USING (customer_id)
    JOIN order_payments USING (order_id)
    GROUP BY customer_unique_id
), cleaned AS (
    SELECT customer_unique_id, count(DISTINCT owned.order_id) AS orders,
           sum(payment_value::DECIMAL(28, 6)) AS paid
    FROM (SELECT DISTINCT customer_unique_id, order_id
          FROM orders_silver o
          JOIN order_customers c
            ON lower(trim(c.customer_id, ' ')) = lower(trim(o.customer_id, ' '))) owned
    JOIN order_payments p ON lower(trim(p.order_id, ' ')) = lower(trim(owned.order_id, ' '))
    GROUP BY customer_unique_id
)
SELECT customer_unique_id,
       coalesce(as_written.orders, 0) AS orders_exact,
       coalesce(cleaned.orders, 0) AS orders_clean,
       round(coalesce(as_written.paid, 0), 2)::DECIMAL(18, 2) AS paid_exact,
       round(coalesce(cleaned.paid, 0), 2)::DECIMAL(18, 2) AS paid_clean,
       orders_exact = 0 AS vanished
FROM as_written
FULL JOIN cleaned USING (customer_unique_id)
WHERE customer_unique_id IS NOT NULL AND (orders_exact <> orders_clean OR paid_exact <> paid_clean)
