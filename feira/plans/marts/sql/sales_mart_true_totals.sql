-- The sales mart's orders with each item and each payment counted once.
-- Builds on: mart_orders
SELECT order_id AS id_pedido, customer_unique_id AS id_unico_cliente, status_pedido, data_compra,
       units::INT AS total_itens_comprados,
       payments::INT AS total_pagamentos,
       goods AS faturamento_produtos,
       freight AS custo_frete,
       goods + freight AS valor_total_pedido_calculado,
       paid AS valor_efetivamente_pago
FROM mart_orders
JOIN (SELECT order_id, count(order_item_id) AS units, sum(price) AS goods,
             sum(freight_value) AS freight
      FROM order_items
      GROUP BY order_id) USING (order_id)
JOIN (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid
      FROM order_payments
      GROUP BY order_id) USING (order_id)
