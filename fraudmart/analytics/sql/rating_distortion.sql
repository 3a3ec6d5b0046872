SELECT
    product_id,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    avg(rating) AS mean_rating,
    avg(rating) FILTER (is_flagged IS NOT TRUE) AS clean_mean_rating,
    mean_rating - clean_mean_rating AS distortion
FROM product_reviews
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING flagged BETWEEN 1 AND n - 1
