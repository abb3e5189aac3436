-- All orders numbered from the heaviest freight share down, those without one first.
-- Builds on: freight_share
SELECT order_id, percentual_frete_proporcional,
       row_number() OVER (ORDER BY percentual_frete_proporcional DESC NULLS FIRST, order_id)
           AS position
FROM freight_share
