-- Delivered orders, revenue and mean price per category. The mean is rounded in whole numbers.
SELECT categoria_produto, quantidade_vendas, receita_total_produtos,
       (sign(millionths) * ((abs(millionths) + 5000 * prices) // (10000 * prices))::BIGINT * 0.01)
           ::DECIMAL(18, 2) AS preco_medio_produto
FROM (SELECT product_category_name AS categoria_produto,
             count(DISTINCT order_id) AS quantidade_vendas,
             sum(price) AS receita_total_produtos,
             sum((price * 1e6)::HUGEINT) AS millionths,
             nullif(count(price), 0) AS prices
      FROM order_items
      JOIN products_silver USING (product_id)
      JOIN orders_silver USING (order_id)
      WHERE status_pedido = 'delivered'
      GROUP BY product_category_name)
