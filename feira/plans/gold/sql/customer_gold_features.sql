-- One wide row per person with a purchase.
-- Builds on: purchases
WITH buying AS (
    SELECT customer_unique_id, count(*) AS orders, sum(paid) AS paid,
           count(*) FILTER (data_entrega_cliente >= prazo_estimado_entrega + INTERVAL 24 HOURS) AS late,
           first(customer_state ORDER BY data_compra DESC, order_id DESC) AS last_state
    FROM purchases
    GROUP BY customer_unique_id
), paying AS (
    SELECT customer_unique_id, max(payment_installments) AS max_installments
    FROM purchases
    JOIN order_payments USING (order_id)
    GROUP BY customer_unique_id
), carts AS (
    SELECT customer_unique_id, count(*) AS items, sum(price::DECIMAL(28, 6)) AS goods,
           sum(freight_value::DECIMAL(28, 6)) AS freight,
           count(DISTINCT product_category_name) AS categories
    FROM purchases
    JOIN order_items USING (order_id)
    LEFT JOIN products_silver USING (product_id)
    GROUP BY customer_unique_id
)
SELECT customer_unique_id,
       orders::INT AS orders,
       TRY_CAST(round(paid, 2) AS DECIMAL(18, 2)) AS paid,
       max_installments,
       coalesce(items, 0) AS items,
       TRY_CAST(round(coalesce(goods, 0), 2) AS DECIMAL(18, 2)) AS goods,
       TRY_CAST(round(coalesce(freight, 0), 2) AS DECIMAL(18, 2)) AS freight,
       coalesce(categories, 0)::INT AS categories,
       late::INT AS late_orders,
       last_state
FROM buying
JOIN paying USING (customer_unique_id)
LEFT JOIN carts USING (customer_unique_id)
