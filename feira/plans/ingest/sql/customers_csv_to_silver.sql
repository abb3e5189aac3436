-- The last good record of each customer entry.
-- Builds on: landed_fields
SELECT DISTINCT ON (customer_id)
       lower(f[1]) AS customer_id, lower(f[2]) AS customer_unique_id,
       f[3] AS customer_zip_code_prefix, f[4] AS customer_city, f[5] AS customer_state
FROM landed_fields
WHERE dataset = 'customers' AND len(f) = 5 AND f[1] <> 'customer_id'
ORDER BY loaded_at DESC, record_id DESC
