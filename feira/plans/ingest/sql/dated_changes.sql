-- Every row of the order feed with its five date fields as lists: trimmed, and strictly converted.
SELECT *,
       [nullif(trim(field, ' '), '') FOR field IN
           [data_compra, data_aprovacao_pagamento, data_envio_transportadora, data_entrega_cliente,
            prazo_estimado_entrega]] AS texts,
       [if(regexp_full_match(t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND t >= '0001',
           TRY_CAST(t AS TIMESTAMP), NULL) FOR t IN texts] AS moments
FROM orders_raw
