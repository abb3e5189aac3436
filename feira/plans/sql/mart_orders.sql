-- The orders that have a customer row, an item and a payment, with their delivery figures.
SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state,
       strftime(data_compra, '%Y-%m') AS ano_mes,
       date_sub('day', data_compra, data_entrega_cliente)::INT AS delivery_days,
       greatest(date_sub('day', prazo_estimado_entrega, data_entrega_cliente), 0)::INT AS delay_days,
       CASE WHEN data_entrega_cliente >= prazo_estimado_entrega + INTERVAL 24 HOURS THEN 'Com Atraso'
            WHEN data_entrega_cliente IS NOT NULL AND data_compra IS NOT NULL THEN 'No Prazo'
            ELSE 'Sem informação de entrega / Retido'
       END AS situacao_logistica
FROM orders_silver o
JOIN order_customers c USING (customer_id)
WHERE order_id IN (SELECT order_id FROM order_items)
  AND order_id IN (SELECT order_id FROM order_payments)
