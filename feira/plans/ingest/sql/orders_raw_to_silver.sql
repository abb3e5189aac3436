-- Each order's latest good change, cleaned and typed.
-- Builds on: dated_changes
SELECT DISTINCT ON (lower(trim(order_id, ' ')))
       lower(trim(order_id, ' ')) AS order_id,
       nullif(lower(trim(customer_id, ' ')), '') AS customer_id,
       nullif(lower(trim(status_pedido, ' ')), '') AS status_pedido,
       moments[1] AS data_compra,
       moments[2] AS data_aprovacao_pagamento,
       moments[3] AS data_envio_transportadora,
       moments[4] AS data_entrega_cliente,
       moments[5] AS prazo_estimado_entrega
FROM dated_changes
WHERE trim(order_id, ' ') <> ''
  AND moments[1] IS NOT NULL
  AND list_count(moments) = list_count(texts)
ORDER BY changed_at DESC, change_id DESC
