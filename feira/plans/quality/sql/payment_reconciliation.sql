-- The orders whose payments differ from goods plus freight, or that lack one of the sides.
SELECT order_id,
       try_cast(bill AS DECIMAL(18, 2)) AS billed,
       try_cast(receipt AS DECIMAL(18, 2)) AS paid,
       try_cast(coalesce(receipt, 0) - coalesce(bill, 0) AS DECIMAL(18, 2)) AS difference,
       CASE WHEN bill IS NULL THEN 'no_items'
            WHEN receipt IS NULL THEN 'no_payments'
            WHEN receipt > bill THEN 'overpaid'
            ELSE 'underpaid'
       END AS finding
FROM (SELECT order_id,
             round(sum(coalesce(price, 0)::VARCHAR::DECIMAL(36, 10))
                   + sum(coalesce(freight_value, 0)::VARCHAR::DECIMAL(36, 10)), 2) AS bill
      FROM order_items
      GROUP BY order_id)
FULL JOIN (SELECT order_id,
                  round(sum(coalesce(payment_value, 0)::VARCHAR::DECIMAL(36, 10)), 2) AS receipt
           FROM order_payments
           GROUP BY order_id) USING (order_id)
WHERE bill IS DISTINCT FROM receipt
