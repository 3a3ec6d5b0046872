WITH lines AS ${extract_transactions},
ordered AS (SELECT product_id FROM products SEMI JOIN lines USING (product_id))
SELECT 'dimension' AS kind, 'dim_customer' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'dimension', 'dim_product', count(*) FROM ordered
UNION ALL
SELECT 'dimension', 'dim_location', count(DISTINCT (shipping_city, shipping_province))
FROM shop_orders WHERE shipping_city IS NOT NULL
UNION ALL
SELECT 'dimension', 'dim_payment_method', count(DISTINCT (payment_method, payment_provider))
FROM lines WHERE payment_method IS NOT NULL
UNION ALL
SELECT 'dimension', 'dim_device', count(device_fingerprint)
FROM (
    SELECT device_fingerprint FROM customer_devices
    UNION SELECT device_fingerprint FROM shop_orders
    UNION SELECT device_fingerprint FROM product_reviews
)
UNION ALL
SELECT 'fact', 'fact_transactions', count(*) FROM lines
UNION ALL
SELECT 'fact', 'fact_reviews', count(*)
FROM product_reviews JOIN customers USING (customer_id) JOIN ordered USING (product_id)
UNION ALL
SELECT 'fact', 'fact_refunds', count(*) FROM ${extract_refunds} JOIN customers USING (customer_id)
