-- The feed's orders by their final status and punctuality.
-- Builds on: orders_raw_to_silver
SELECT status_pedido,
       CASE WHEN data_entrega_cliente >= prazo_estimado_entrega + INTERVAL 24 HOURS THEN 'Com Atraso'
            WHEN data_entrega_cliente IS NOT NULL THEN 'No Prazo'
            ELSE 'Sem informação de entrega / Retido'
       END AS situacao_logistica,
       count(*) AS total_pedidos
FROM orders_raw_to_silver
GROUP BY ALL
