-- One row on basket sizes.
SELECT coalesce(orders, 0)::INT AS total_pedidos,
       ((200 * items + orders) // (2 * orders) * 0.01)::DECIMAL(18, 2) AS media_itens_por_pedido,
       smallest::INT AS menor_carrinho,
       largest::INT AS maior_carrinho,
       several::INT AS pedidos_multiplos_itens,
       ((20000 * several + orders) // (2 * orders) * 0.01)::DECIMAL(18, 2)
           AS percentual_multiplos_itens
FROM (SELECT nullif(count(*), 0) AS orders, sum(size)::BIGINT AS items, min(size) AS smallest,
             max(size) AS largest, count(*) FILTER (size > 1) AS several
      FROM (SELECT count(*) AS size FROM order_items GROUP BY order_id))
