WITH worded AS (
    SELECT *, regexp_extract_all(lower(review_text), '[^ \t\r\n]+') AS words FROM product_reviews
)
SELECT
    sha256(array_to_string(words, ' ')) AS text_digest,
    min(review_id) AS first_review_id,
    CAST(len(words) AS INTEGER) AS word_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    avg(rating) AS mean_rating
FROM worded
WHERE len(words) > 0
GROUP BY words
HAVING customer_count >= 2
