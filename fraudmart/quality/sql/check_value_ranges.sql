WITH bounds(table_name, column_name, low, high) AS (
    VALUES
        ('order_items', 'quantity', 1, NULL),
        ('product_reviews', 'rating', 1, 5),
        ('shop_orders', 'order_date', 20250101, 20261231),
        ('product_reviews', 'reviewed_at', 20250101, 20261231),
        ('refund_records', 'processed_at', 20250101, 20261231)
), measured(column_name, value) AS (
    SELECT 'quantity', CAST(quantity AS BIGINT) FROM order_items
    UNION ALL SELECT 'rating', rating FROM product_reviews
    UNION ALL SELECT 'order_date', CAST(strftime(order_date, '%Y%m%d') AS INTEGER) FROM shop_orders
    UNION ALL SELECT 'reviewed_at', CAST(strftime(reviewed_at, '%Y%m%d') AS INTEGER) FROM product_reviews
    UNION ALL SELECT 'processed_at', CAST(strftime(processed_at, '%Y%m%d') AS INTEGER) FROM refund_records
)
SELECT
    table_name, column_name,
    count(value) AS rows_checked,
    count(*) FILTER (value < low OR value > high) AS violations,
    min(value) AS least_value,
    max(value) AS greatest_value
FROM bounds LEFT JOIN measured USING (column_name)
GROUP BY table_name, column_name
