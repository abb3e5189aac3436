-- Each person's standing, paid orders with catalogued items. Means are rounded in whole numbers.
WITH carts AS (
    SELECT order_id, count(order_item_id) AS items,
           count(DISTINCT product_category_name) AS categories
    FROM order_items
    JOIN products_silver USING (product_id)
    GROUP BY order_id
), bills AS (
    SELECT order_id, sum((payment_value * 1e6)::HUGEINT) AS millionths
    FROM order_payments
    GROUP BY order_id
), people AS (
    SELECT customer_unique_id, count(*) AS orders, sum(items)::BIGINT AS items,
           sum(categories)::BIGINT AS categories, sign(sum(millionths)) AS direction,
           abs(sum(millionths)) // (10000 * count(*)) AS cents,
           abs(sum(millionths)) % (10000 * count(*)) - 5000 * count(*) AS beyond_half
    FROM orders_silver
    JOIN order_customers USING (customer_id)
    JOIN carts USING (order_id)
    JOIN bills USING (order_id)
    WHERE status_pedido NOT IN ('canceled', 'unavailable')
    GROUP BY customer_unique_id
)
SELECT customer_unique_id,
       orders AS total_pedidos,
       items AS total_itens_comprados,
       categories AS total_categorias_exploradas,
       ((200 * items + orders) // (2 * orders) * 0.01)::DECIMAL(18, 2) AS media_itens_por_pedido,
       direction * (cents + if(beyond_half = 0, cents % 2, (beyond_half > 0)::INT)) / 100
           AS ticket_medio_cliente,
       CASE WHEN items / orders = 1 THEN '1. Carrinho Unitário (1 Item)'
            WHEN items / orders > 1 AND items / orders <= 3 THEN '2. Carrinho Múltiplo (2 a 3 Itens)'
            ELSE '3. Carrinho Volumoso (+3 Itens)'
       END AS padrao_comportamental_carrinho
FROM people
