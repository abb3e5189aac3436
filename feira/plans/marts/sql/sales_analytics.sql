-- The sales mart, from the join that really pairs every item with every payment.
SELECT order_id AS id_pedido, customer_id AS id_cliente_pedido,
       customer_unique_id AS id_unico_cliente, customer_state AS uf_cliente,
       customer_city AS cidade_cliente, status_pedido, data_compra, data_aprovacao_pagamento,
       data_envio_transportadora, data_entrega_cliente, prazo_estimado_entrega,
       date_sub('day', data_compra, data_entrega_cliente)::INT AS dias_entrega_real,
       greatest(date_sub('day', prazo_estimado_entrega, data_entrega_cliente), 0)::INT AS dias_atraso,
       count(order_item_id)::INT AS total_itens_comprados,
       sum(price) AS faturamento_produtos,
       sum(freight_value) AS custo_frete,
       sum(price) + sum(freight_value) AS valor_total_pedido_calculado,
       sum(payment_value) AS valor_efetivamente_pago,
       string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS formas_pagamento,
       TRY_CAST(max(payment_installments) AS INT) AS numero_max_parcelas
FROM orders_silver
JOIN order_customers USING (customer_id)
JOIN order_items USING (order_id)
JOIN order_payments USING (order_id)
GROUP BY ALL
