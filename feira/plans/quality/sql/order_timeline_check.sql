-- The orders with each kind of contradiction in their times.
WITH steps AS (
    SELECT order_id, status_pedido AS status, data_compra AS bought,
           data_aprovacao_pagamento AS approved, data_envio_transportadora AS shipped,
           data_entrega_cliente AS delivered, prazo_estimado_entrega AS promised,
           coalesce(lower(trim(status_pedido, ' ')), '') AS meant
    FROM orders_silver
),
faulty AS (
    SELECT list(order_id) FILTER (approved < bought) AS approved_before_bought,
           list(order_id) FILTER (shipped < bought) AS shipped_before_bought,
           list(order_id) FILTER (delivered < bought) AS delivered_before_bought,
           list(order_id) FILTER (shipped < approved) AS shipped_before_approved,
           list(order_id) FILTER (delivered < approved) AS delivered_before_approved,
           list(order_id) FILTER (delivered < shipped) AS delivered_before_shipped,
           list(order_id) FILTER (promised::DATE < bought::DATE) AS promised_before_bought,
           list(order_id) FILTER (bought ISNULL) AS no_purchase_time,
           list(order_id) FILTER (meant = 'delivered' AND delivered ISNULL) AS no_delivery_time,
           list(order_id) FILTER (delivered NOTNULL AND promised ISNULL) AS no_promised_date,
           list(order_id) FILTER (delivered NOTNULL AND meant <> 'delivered')
               AS status_not_delivered,
           list(order_id) FILTER (meant = 'delivered' AND status <> meant) AS status_misspelt
    FROM steps
)
SELECT name AS fault,
       len(value) AS orders,
       len(value) / (SELECT nullif(count(*), 0) FROM orders_silver) AS share,
       list_min(value) AS example
FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), []) FROM faulty) ON COLUMNS(*))
