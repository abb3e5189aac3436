-- The version of each review that counts.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, updated_at
FROM order_reviews
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY updated_at DESC NULLS LAST, review_score NULLS LAST,
             review_comment_message NULLS LAST, review_comment_title NULLS LAST)
