SELECT
    order_id, customer_id, order_date, status, total_amount, discount_amount, shipping_cost, net_amount, promo_id,
    shipping_city, shipping_province, shipping_lat, shipping_lng, shipping_method, device_fingerprint,
    ip_address AS order_ip, shop_orders.is_flagged,
    order_item_id, product_id, quantity, unit_price, subtotal, discount_per_item,
    full_name, city AS customer_city, province AS customer_province, account_type, registered_at,
    product_name, base_price, cost_price, category_name, parent_category,
    payment_method, payment_provider, amount AS payment_amount, source_account,
    courier, shipping_status, recipient_name
FROM shop_orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN shipments USING (order_id)
LEFT JOIN order_items USING (order_id)
LEFT JOIN ${categorized_products} USING (product_id)
