SELECT
    product_id,
    CAST(reviewed_at AS DATE) AS review_day,
    count(*) AS review_count,
    count(*) FILTER (rating IN (1, 2)) AS low_reviews,
    count(DISTINCT customer_id) FILTER (rating IN (1, 2)) AS low_reviewers,
    count(*) FILTER (rating IN (1, 2) AND is_flagged) AS flagged_low_reviews
FROM product_reviews
WHERE product_id IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY product_id, review_day
HAVING low_reviews >= 3
