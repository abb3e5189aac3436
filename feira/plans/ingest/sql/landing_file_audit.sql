-- How many records of each kind every landed file held.
-- Builds on: landed_fields
WITH classified AS (
    SELECT r.dataset, file_name, r.loaded_at,
           CASE WHEN trim(coalesce(csv_text, ''), ' ') = '' THEN 'blank'
                WHEN regexp_matches(csv_text, '^(order|customer|product|review)_id,') THEN 'header'
                WHEN (r.dataset, len(f)) IN (('items', 7), ('payments', 5), ('customers', 5),
                                             ('products', 8), ('reviews', 9)) THEN 'wellformed'
                ELSE 'malformed'
           END AS kind
    FROM landing_records r
    LEFT JOIN landed_fields USING (record_id)
)
SELECT dataset, file_name, max(loaded_at) AS loaded_at, count(*) AS records,
       count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'header') AS headers,
       count(*) FILTER (kind = 'malformed') AS malformed,
       count(*) FILTER (kind = 'wellformed') AS wellformed
FROM classified
GROUP BY dataset, file_name
