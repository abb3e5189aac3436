-- The last good record of each product, with its measures rounded half to even.
-- Builds on: landed_fields
SELECT DISTINCT ON (product_id)
       lower(f[1]) AS product_id, f[2] AS product_category_name,
       m[1] AS product_name_length, m[2] AS product_description_length, m[3] AS product_weight_g,
       m[4] AS product_length_cm, m[5] AS product_height_cm, m[6] AS product_width_cm
FROM (SELECT *,
             [TRY_CAST(if(abs(n % 1) = 0.5, 2 * round(n / 2), round(n)) AS INT)
                 FOR n IN numbers[3:8]] AS m
      FROM landed_fields
      WHERE dataset = 'products' AND len(f) = 8)
WHERE product_id IS NOT NULL AND list_count(f[3:8]) = list_count(m)
ORDER BY loaded_at DESC, record_id DESC
