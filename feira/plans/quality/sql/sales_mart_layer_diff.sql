-- The sales mart's orders whose last raw change, uncleaned, shows other figures.
-- Builds on: mart_orders
WITH last_changes AS (
    SELECT DISTINCT ON (order_id) order_id, status_pedido,
           [if(regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND t >= '0001',
               TRY_CAST(t AS TIMESTAMP), NULL)
               FOR t IN [data_compra, data_entrega_cliente, prazo_estimado_entrega]] AS moments
    FROM orders_raw
    ORDER BY changed_at DESC, change_id DESC
)
SELECT order_id AS id_pedido,
       fed.status_pedido AS raw_status,
       mart.status_pedido AS silver_status,
       date_sub('day', moments[1], moments[2])::INT AS raw_delivery_days,
       delivery_days AS silver_delivery_days,
       greatest(date_sub('day', moments[3], moments[2]), 0)::INT AS raw_delay_days,
       delay_days AS silver_delay_days
FROM mart_orders mart
JOIN last_changes fed USING (order_id)
WHERE raw_status IS DISTINCT FROM silver_status
   OR raw_delivery_days IS DISTINCT FROM silver_delivery_days
   OR raw_delay_days <> silver_delay_days
