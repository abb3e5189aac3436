-- The item rows beyond a fence, with the first reason and both upper fences.
-- Builds on: item_fences, fenced_items
SELECT * EXCLUDE (price_reason, freight_reason),
       (SELECT price_high FROM item_fences) AS teto_preco,
       (SELECT freight_high FROM item_fences) AS teto_frete
FROM fenced_items
WHERE motivo_outlier IS NOT NULL
