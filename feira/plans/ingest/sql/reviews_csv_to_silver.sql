-- The last edit of each review, with its two zoned stamps as UTC clock time.
-- Builds on: landed_fields
SELECT DISTINCT ON (review_id, order_id)
       lower(f[1]) AS review_id, lower(f[2]) AS order_id,
       TRY_CAST(wholes[3] AS SMALLINT) AS review_score,
       f[4] AS review_comment_title, f[5] AS review_comment_message,
       moments[6] AS review_creation_date, moments[7] AS review_answer_timestamp,
       stamps[1] AS created_at, stamps[2] AS updated_at
FROM (SELECT *,
             [if(t >= '0001' AND regexp_full_match(
                     t, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]([01]\d|2[0-3]):[0-5]\d'),
                 TRY_CAST(t[:19] AS TIMESTAMP) - to_minutes(
                     if(t[20] = '-', -1, 1) * (60 * TRY_CAST(t[21:22] AS INT) + TRY_CAST(t[24:] AS INT))),
                 NULL) FOR t IN f[8:9]] AS stamps
      FROM landed_fields
      WHERE dataset = 'reviews' AND len(f) = 9)
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
  AND (f[3] IS NULL) = (review_score IS NULL)
  AND list_count(f[6:9]) = list_count(moments[6:7] || stamps)
ORDER BY updated_at DESC NULLS LAST, record_id DESC
