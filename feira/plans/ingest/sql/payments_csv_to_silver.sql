-- The last good record of each payment.
-- Builds on: landed_fields
SELECT DISTINCT ON (order_id, payment_sequential)
       lower(f[1]) AS order_id, TRY_CAST(wholes[2] AS INT) AS payment_sequential,
       f[3] AS payment_type, TRY_CAST(wholes[4] AS INT) AS payment_installments,
       numbers[5] AS payment_value
FROM landed_fields
WHERE dataset = 'payments' AND len(f) = 5
  AND order_id IS NOT NULL AND payment_sequential IS NOT NULL
  AND (f[4] IS NULL) = (payment_installments IS NULL)
  AND (f[5] IS NULL) = (payment_value IS NULL)
ORDER BY loaded_at DESC, record_id DESC
