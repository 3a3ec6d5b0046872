SELECT
    review_id, customer_id, product_id, reviewed_at, rating, is_flagged, first_order_date
FROM product_reviews
LEFT JOIN (
    SELECT customer_id, product_id, min(order_date) AS first_order_date
    FROM shop_orders JOIN order_items USING (order_id)
    GROUP BY customer_id, product_id
) USING (customer_id, product_id)
WHERE is_verified AND customer_id IS NOT NULL AND product_id IS NOT NULL AND reviewed_at IS NOT NULL
    AND (first_order_date <= reviewed_at) IS NOT TRUE
