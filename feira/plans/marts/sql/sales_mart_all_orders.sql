-- The sales mart's totals with outer joins, and flags for what each order has.
SELECT o.order_id AS id_pedido, status_pedido, customer_unique_id AS id_unico_cliente,
       customer_state AS uf_cliente,
       count(c.customer_id) > 0 AS has_customer,
       count(i.order_id) > 0 AS has_items,
       count(p.order_id) > 0 AS has_payments,
       count(order_item_id)::INT AS total_itens_comprados,
       sum(price) AS faturamento_produtos,
       sum(freight_value) AS custo_frete,
       sum(payment_value) AS valor_efetivamente_pago,
       string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS formas_pagamento
FROM orders_silver o
LEFT JOIN order_customers c ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN order_payments p ON p.order_id = o.order_id
GROUP BY ALL
