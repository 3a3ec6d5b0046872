FROM (
    SELECT 'categories', 'parent_category_id', 'categories', count(c.parent_category_id),
        count(c.parent_category_id) - count(p.category_id),
        count(DISTINCT c.parent_category_id) - count(DISTINCT p.category_id)
    FROM categories c LEFT JOIN categories p ON p.category_id = c.parent_category_id
    UNION ALL
    SELECT 'products', 'category_id', 'categories', count(c.category_id),
        count(c.category_id) - count(p.category_id), count(DISTINCT c.category_id) - count(DISTINCT p.category_id)
    FROM products c LEFT JOIN categories p ON p.category_id = c.category_id
    UNION ALL
    SELECT 'customer_devices', 'customer_id', 'customers', count(c.customer_id),
        count(c.customer_id) - count(p.customer_id), count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM customer_devices c LEFT JOIN customers p ON p.customer_id = c.customer_id
    UNION ALL
    SELECT 'shop_orders', 'customer_id', 'customers', count(c.customer_id),
        count(c.customer_id) - count(p.customer_id), count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM shop_orders c LEFT JOIN customers p ON p.customer_id = c.customer_id
    UNION ALL
    SELECT 'product_reviews', 'customer_id', 'customers', count(c.customer_id),
        count(c.customer_id) - count(p.customer_id), count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM product_reviews c LEFT JOIN customers p ON p.customer_id = c.customer_id
    UNION ALL
    SELECT 'refund_records', 'customer_id', 'customers', count(c.customer_id),
        count(c.customer_id) - count(p.customer_id), count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM refund_records c LEFT JOIN customers p ON p.customer_id = c.customer_id
    UNION ALL
    SELECT 'promo_usage', 'customer_id', 'customers', count(c.customer_id),
        count(c.customer_id) - count(p.customer_id), count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id)
    FROM promo_usage c LEFT JOIN customers p ON p.customer_id = c.customer_id
    UNION ALL
    SELECT 'order_items', 'order_id', 'shop_orders', count(c.order_id),
        count(c.order_id) - count(p.order_id), count(DISTINCT c.order_id) - count(DISTINCT p.order_id)
    FROM order_items c LEFT JOIN shop_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'payments', 'order_id', 'shop_orders', count(c.order_id),
        count(c.order_id) - count(p.order_id), count(DISTINCT c.order_id) - count(DISTINCT p.order_id)
    FROM payments c LEFT JOIN shop_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'shipments', 'order_id', 'shop_orders', count(c.order_id),
        count(c.order_id) - count(p.order_id), count(DISTINCT c.order_id) - count(DISTINCT p.order_id)
    FROM shipments c LEFT JOIN shop_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'product_reviews', 'order_id', 'shop_orders', count(c.order_id),
        count(c.order_id) - count(p.order_id), count(DISTINCT c.order_id) - count(DISTINCT p.order_id)
    FROM product_reviews c LEFT JOIN shop_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'refund_records', 'order_id', 'shop_orders', count(c.order_id),
        count(c.order_id) - count(p.order_id), count(DISTINCT c.order_id) - count(DISTINCT p.order_id)
    FROM refund_records c LEFT JOIN shop_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'promo_usage', 'order_id', 'shop_orders', count(c.order_id),
        count(c.order_id) - count(p.order_id), count(DISTINCT c.order_id) - count(DISTINCT p.order_id)
    FROM promo_usage c LEFT JOIN shop_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'order_items', 'product_id', 'products', count(c.product_id),
        count(c.product_id) - count(p.product_id), count(DISTINCT c.product_id) - count(DISTINCT p.product_id)
    FROM order_items c LEFT JOIN products p ON p.product_id = c.product_id
    UNION ALL
    SELECT 'product_reviews', 'product_id', 'products', count(c.product_id),
        count(c.product_id) - count(p.product_id), count(DISTINCT c.product_id) - count(DISTINCT p.product_id)
    FROM product_reviews c LEFT JOIN products p ON p.product_id = c.product_id
    UNION ALL
    SELECT 'shop_orders', 'promo_id', 'promo_codes', count(c.promo_id),
        count(c.promo_id) - count(p.promo_id), count(DISTINCT c.promo_id) - count(DISTINCT p.promo_id)
    FROM shop_orders c LEFT JOIN promo_codes p ON p.promo_id = c.promo_id
    UNION ALL
    SELECT 'promo_usage', 'promo_id', 'promo_codes', count(c.promo_id),
        count(c.promo_id) - count(p.promo_id), count(DISTINCT c.promo_id) - count(DISTINCT p.promo_id)
    FROM promo_usage c LEFT JOIN promo_codes p ON p.promo_id = c.promo_id
) checks(table_name, column_name, parent_table, rows_checked, violations, missing_keys)
