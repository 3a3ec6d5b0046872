WITH activity AS (
    SELECT product_id, 'line' AS kind, is_flagged, refunded.order_id AS refunded_order
    FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN (SELECT DISTINCT order_id FROM refund_records) refunded USING (order_id)
    UNION ALL
    SELECT product_id, 'review', is_flagged, NULL FROM product_reviews
)
SELECT
    category_name,
    count(*) FILTER (kind = 'line') AS line_count,
    count(*) FILTER (kind = 'line' AND is_flagged) AS flagged_lines,
    CAST(coalesce((20000 * flagged_lines + line_count) // nullif(2 * line_count, 0), 0) * 0.0001 AS DECIMAL(5, 4))
        AS line_fraud_rate,
    count(*) FILTER (kind = 'review') AS review_count,
    count(*) FILTER (kind = 'review' AND is_flagged) AS flagged_reviews,
    CAST(coalesce((20000 * flagged_reviews + review_count) // nullif(2 * review_count, 0), 0) * 0.0001 AS DECIMAL(5, 4))
        AS review_fraud_rate,
    count(DISTINCT refunded_order) AS refunded_orders
FROM activity LEFT JOIN ${categorized_products} USING (product_id)
GROUP BY category_name
