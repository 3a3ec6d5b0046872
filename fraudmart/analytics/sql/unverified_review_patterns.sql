SELECT
    review_source, is_verified,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate,
    avg(rating) AS mean_rating
FROM product_reviews
GROUP BY review_source, is_verified
