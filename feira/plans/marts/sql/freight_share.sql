-- Each order's totals and freight percentage, which is rounded in whole numbers.
SELECT * EXCLUDE (part, whole),
       (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole)))::BIGINT
           * 0.01)::DECIMAL(18, 2) AS percentual_frete_proporcional
FROM (SELECT order_id,
             count(order_item_id) AS total_itens_pedido,
             sum(price) AS total_produtos,
             sum(freight_value) AS total_frete,
             sum(price + freight_value) AS valor_total_pedido,
             sum((freight_value * 1e6)::HUGEINT) AS part,
             nullif(sum((price * 1e6)::HUGEINT + (freight_value * 1e6)::HUGEINT), 0) AS whole
      FROM order_items
      GROUP BY order_id)
