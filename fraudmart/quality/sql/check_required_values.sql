FROM (
    SELECT 'customers', 'full_name', count(*), count(*) - count(full_name),
        min(customer_id) FILTER (full_name IS NULL) FROM customers
    UNION ALL
    SELECT 'customers', 'account_type', count(*), count(*) - count(account_type),
        min(customer_id) FILTER (account_type IS NULL) FROM customers
    UNION ALL
    SELECT 'customers', 'registered_at', count(*), count(*) - count(registered_at),
        min(customer_id) FILTER (registered_at IS NULL) FROM customers
    UNION ALL
    SELECT 'products', 'product_name', count(*), count(*) - count(product_name),
        min(product_id) FILTER (product_name IS NULL) FROM products
    UNION ALL
    SELECT 'products', 'base_price', count(*), count(*) - count(base_price),
        min(product_id) FILTER (base_price IS NULL) FROM products
    UNION ALL
    SELECT 'customer_devices', 'device_fingerprint', count(*), count(*) - count(device_fingerprint),
        min(device_id) FILTER (device_fingerprint IS NULL) FROM customer_devices
    UNION ALL
    SELECT 'customer_devices', 'is_flagged', count(*), count(*) - count(is_flagged),
        min(device_id) FILTER (is_flagged IS NULL) FROM customer_devices
    UNION ALL
    SELECT 'shop_orders', 'customer_id', count(*), count(*) - count(customer_id),
        min(order_id) FILTER (customer_id IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'order_date', count(*), count(*) - count(order_date),
        min(order_id) FILTER (order_date IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'total_amount', count(*), count(*) - count(total_amount),
        min(order_id) FILTER (total_amount IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'discount_amount', count(*), count(*) - count(discount_amount),
        min(order_id) FILTER (discount_amount IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'shipping_cost', count(*), count(*) - count(shipping_cost),
        min(order_id) FILTER (shipping_cost IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'net_amount', count(*), count(*) - count(net_amount),
        min(order_id) FILTER (net_amount IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'shipping_city', count(*), count(*) - count(shipping_city),
        min(order_id) FILTER (shipping_city IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'is_flagged', count(*), count(*) - count(is_flagged),
        min(order_id) FILTER (is_flagged IS NULL) FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'quantity', count(*), count(*) - count(quantity),
        min(order_item_id) FILTER (quantity IS NULL) FROM order_items
    UNION ALL
    SELECT 'payments', 'payment_method', count(*), count(*) - count(payment_method),
        min(payment_id) FILTER (payment_method IS NULL) FROM payments
    UNION ALL
    SELECT 'product_reviews', 'product_id', count(*), count(*) - count(product_id),
        min(review_id) FILTER (product_id IS NULL) FROM product_reviews
    UNION ALL
    SELECT 'product_reviews', 'customer_id', count(*), count(*) - count(customer_id),
        min(review_id) FILTER (customer_id IS NULL) FROM product_reviews
    UNION ALL
    SELECT 'product_reviews', 'rating', count(*), count(*) - count(rating),
        min(review_id) FILTER (rating IS NULL) FROM product_reviews
    UNION ALL
    SELECT 'product_reviews', 'review_source', count(*), count(*) - count(review_source),
        min(review_id) FILTER (review_source IS NULL) FROM product_reviews
    UNION ALL
    SELECT 'product_reviews', 'is_verified', count(*), count(*) - count(is_verified),
        min(review_id) FILTER (is_verified IS NULL) FROM product_reviews
    UNION ALL
    SELECT 'product_reviews', 'is_flagged', count(*), count(*) - count(is_flagged),
        min(review_id) FILTER (is_flagged IS NULL) FROM product_reviews
    UNION ALL
    SELECT 'product_reviews', 'reviewed_at', count(*), count(*) - count(reviewed_at),
        min(review_id) FILTER (reviewed_at IS NULL) FROM product_reviews
    UNION ALL
    SELECT 'refund_records', 'order_id', count(*), count(*) - count(order_id),
        min(refund_id) FILTER (order_id IS NULL) FROM refund_records
    UNION ALL
    SELECT 'refund_records', 'customer_id', count(*), count(*) - count(customer_id),
        min(refund_id) FILTER (customer_id IS NULL) FROM refund_records
    UNION ALL
    SELECT 'refund_records', 'refund_amount', count(*), count(*) - count(refund_amount),
        min(refund_id) FILTER (refund_amount IS NULL) FROM refund_records
    UNION ALL
    SELECT 'refund_records', 'refund_category', count(*), count(*) - count(refund_category),
        min(refund_id) FILTER (refund_category IS NULL) FROM refund_records
    UNION ALL
    SELECT 'refund_records', 'processed_at', count(*), count(*) - count(processed_at),
        min(refund_id) FILTER (processed_at IS NULL) FROM refund_records
    UNION ALL
    SELECT 'refund_records', 'is_flagged', count(*), count(*) - count(is_flagged),
        min(refund_id) FILTER (is_flagged IS NULL) FROM refund_records
) checks(table_name, column_name, rows_checked, violations, first_id)
