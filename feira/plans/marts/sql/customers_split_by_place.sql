-- People with delivered, paid orders in several places, and their class either way.
WITH places AS (
    SELECT customer_unique_id, count(DISTINCT order_id) AS orders
    FROM orders_silver
    JOIN order_customers USING (customer_id)
    JOIN order_payments USING (order_id)
    WHERE status_pedido = 'delivered' AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id, customer_city, customer_state
), people AS (
    SELECT customer_unique_id, count(*)::INT AS places, sum(orders)::INT AS total_orders,
           max(orders)::INT AS best_place_orders,
           [NULL, 'Retornou uma vez', 'Recorrente frequente', 'Recorrente frequente', 'VIP'] AS classes
    FROM places
    GROUP BY customer_unique_id
)
SELECT * EXCLUDE (classes),
       classes[least(total_orders, 5)] AS class_as_person,
       classes[least(best_place_orders, 5)] AS class_by_place,
       class_as_person IS DISTINCT FROM class_by_place AS understated
FROM people
WHERE places > 1
