WITH verdicts AS (
    SELECT customer_id, product_id, CAST(reviewed_at AS DATE) AS day, rating > 3 AS is_praise
    FROM product_reviews
    WHERE rating IN (1, 2, 4, 5)
)
SELECT
    a.customer_id AS customer_a,
    b.customer_id AS customer_b,
    count(DISTINCT product_id) AS shared_products,
    min(day) AS first_day,
    max(day) AS last_day
FROM verdicts a JOIN verdicts b USING (product_id, day, is_praise)
WHERE a.customer_id < b.customer_id
GROUP BY customer_a, customer_b
HAVING shared_products >= 2
