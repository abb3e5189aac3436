-- For each date field of the order feed, the values that do and do not convert.
-- Builds on: dated_changes
SELECT column_name,
       count(change_id) AS row_count,
       count(change_id) - count(text) AS missing,
       count(moment) AS convertible,
       count(text) FILTER (moment IS NULL) AS unconvertible,
       min(moment) AS earliest,
       max(moment) AS latest,
       min(text) FILTER (moment IS NULL) AS bad_example,
       unconvertible = 0 AS conforms
FROM (VALUES (1, 'data_compra'), (2, 'data_aprovacao_pagamento'), (3, 'data_envio_transportadora'),
             (4, 'data_entrega_cliente'), (5, 'prazo_estimado_entrega')) fields (place, column_name)
LEFT JOIN (SELECT change_id, generate_subscripts(texts, 1) AS place, unnest(texts) AS text,
                  unnest(moments) AS moment
           FROM dated_changes) USING (place)
GROUP BY column_name
