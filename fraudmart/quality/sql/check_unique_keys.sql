WITH refund_extract AS ${extract_refunds},
groups(table_name, key_columns, sizes) AS (
    SELECT 'customers', 'customer_id', list(n)
    FROM (SELECT count(*) AS n FROM customers WHERE customer_id NOTNULL GROUP BY customer_id)
    UNION ALL
    SELECT 'categories', 'category_id', list(n)
    FROM (SELECT count(*) AS n FROM categories WHERE category_id NOTNULL GROUP BY category_id)
    UNION ALL
    SELECT 'products', 'product_id', list(n)
    FROM (SELECT count(*) AS n FROM products WHERE product_id NOTNULL GROUP BY product_id)
    UNION ALL
    SELECT 'promo_codes', 'promo_id', list(n)
    FROM (SELECT count(*) AS n FROM promo_codes WHERE promo_id NOTNULL GROUP BY promo_id)
    UNION ALL
    SELECT 'customer_devices', 'device_id', list(n)
    FROM (SELECT count(*) AS n FROM customer_devices WHERE device_id NOTNULL GROUP BY device_id)
    UNION ALL
    SELECT 'shop_orders', 'order_id', list(n)
    FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id NOTNULL GROUP BY order_id)
    UNION ALL
    SELECT 'order_items', 'order_item_id', list(n)
    FROM (SELECT count(*) AS n FROM order_items WHERE order_item_id NOTNULL GROUP BY order_item_id)
    UNION ALL
    SELECT 'payments', 'payment_id', list(n)
    FROM (SELECT count(*) AS n FROM payments WHERE payment_id NOTNULL GROUP BY payment_id)
    UNION ALL
    SELECT 'shipments', 'shipment_id', list(n)
    FROM (SELECT count(*) AS n FROM shipments WHERE shipment_id NOTNULL GROUP BY shipment_id)
    UNION ALL
    SELECT 'product_reviews', 'review_id', list(n)
    FROM (SELECT count(*) AS n FROM product_reviews WHERE review_id NOTNULL GROUP BY review_id)
    UNION ALL
    SELECT 'refund_records', 'refund_id', list(n)
    FROM (SELECT count(*) AS n FROM refund_records WHERE refund_id NOTNULL GROUP BY refund_id)
    UNION ALL
    SELECT 'promo_usage', 'usage_id', list(n)
    FROM (SELECT count(*) AS n FROM promo_usage WHERE usage_id NOTNULL GROUP BY usage_id)
    UNION ALL
    SELECT 'customers', 'customer_uuid', list(n)
    FROM (SELECT count(*) AS n FROM customers WHERE customer_uuid NOTNULL GROUP BY customer_uuid)
    UNION ALL
    SELECT 'customers', 'email', list(n)
    FROM (SELECT count(*) AS n FROM customers WHERE email NOTNULL GROUP BY email)
    UNION ALL
    SELECT 'products', 'product_uuid', list(n)
    FROM (SELECT count(*) AS n FROM products WHERE product_uuid NOTNULL GROUP BY product_uuid)
    UNION ALL
    SELECT 'promo_codes', 'promo_code', list(n)
    FROM (SELECT count(*) AS n FROM promo_codes WHERE promo_code NOTNULL GROUP BY promo_code)
    UNION ALL
    SELECT 'shop_orders', 'order_uuid', list(n)
    FROM (SELECT count(*) AS n FROM shop_orders WHERE order_uuid NOTNULL GROUP BY order_uuid)
    UNION ALL
    SELECT 'customer_devices', 'customer_id,device_fingerprint', list(n)
    FROM (
        SELECT count(*) AS n FROM customer_devices
        WHERE customer_id NOTNULL AND device_fingerprint NOTNULL GROUP BY customer_id, device_fingerprint
    )
    UNION ALL
    SELECT 'promo_usage', 'promo_id,order_id', list(n)
    FROM (SELECT count(*) AS n FROM promo_usage WHERE promo_id NOTNULL AND order_id NOTNULL GROUP BY promo_id, order_id)
    UNION ALL
    SELECT 'refund_extract', 'refund_id', list(n)
    FROM (SELECT count(*) AS n FROM refund_extract WHERE refund_id NOTNULL GROUP BY refund_id)
)
SELECT
    table_name, key_columns,
    CAST(coalesce(list_sum(sizes), 0) AS BIGINT) AS rows_checked,
    coalesce(len([n FOR n IN sizes IF n > 1]), 0) AS repeated_keys,
    rows_checked - coalesce(len(sizes), 0) AS surplus_rows
FROM groups
