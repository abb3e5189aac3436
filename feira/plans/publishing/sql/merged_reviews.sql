-- The silver reviews with those landed ones merged in that no stored version is newer than.
-- Builds on: reviews_csv_to_silver
WITH newer AS (
    SELECT * FROM reviews_csv_to_silver landed
    WHERE NOT EXISTS (
        FROM order_reviews kept
        WHERE kept.review_id = landed.review_id AND kept.order_id = landed.order_id
          AND kept.updated_at > coalesce(landed.updated_at, '-infinity'))
)
SELECT * FROM order_reviews ANTI JOIN newer USING (review_id, order_id)
UNION ALL
SELECT * FROM newer
