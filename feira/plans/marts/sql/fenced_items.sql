-- Every item row with the reasons, if any, for which its price and its freight are outliers.
-- Builds on: item_fences
SELECT *, coalesce(price_reason, freight_reason) AS motivo_outlier
FROM (SELECT *,
             CASE WHEN price > (SELECT price_high + 1e-9 FROM item_fences)
                  THEN 'Preço Acima do Limite'
                  WHEN price < (SELECT price_low - 1e-9 FROM item_fences)
                  THEN 'Preço Abaixo do Limite'
             END AS price_reason,
             CASE WHEN freight_value > (SELECT freight_high + 1e-9 FROM item_fences)
                  THEN 'Frete Acima do Limite'
                  WHEN freight_value < (SELECT freight_low - 1e-9 FROM item_fences)
                  THEN 'Frete Abaixo do Limite'
             END AS freight_reason
      FROM order_items)
