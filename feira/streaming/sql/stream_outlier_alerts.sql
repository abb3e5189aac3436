-- The landed item records with an amount beyond the fences of the silver items.
-- Builds on: landed_fields, item_fences
SELECT *
FROM (SELECT *,
             CASE WHEN price > (SELECT price_high + 1e-9 FROM item_fences)
                  THEN 'Preço Acima do Limite'
                  WHEN price < (SELECT price_low - 1e-9 FROM item_fences)
                  THEN 'Preço Abaixo do Limite'
                  WHEN freight_value > (SELECT freight_high + 1e-9 FROM item_fences)
                  THEN 'Frete Acima do Limite'
                  WHEN freight_value < (SELECT freight_low - 1e-9 FROM item_fences)
                  THEN 'Frete Abaixo do Limite'
             END AS motivo_outlier
      FROM (SELECT record_id, lower(f[1]) AS order_id, numbers[6] AS price,
                   numbers[7] AS freight_value
            FROM landed_fields
            WHERE dataset = 'items' AND len(f) = 7))
WHERE motivo_outlier IS NOT NULL
