WITH broken(order_id, rule_name) AS (
    SELECT order_id, 'customer' FROM shop_orders
    ANTI JOIN (FROM customers WHERE account_type IS NOT NULL AND registered_at IS NOT NULL) USING (customer_id)
    UNION SELECT order_id, 'date' FROM shop_orders WHERE year(order_date) NOT IN (2025, 2026)
    UNION SELECT order_id, 'location' FROM shop_orders WHERE shipping_city IS NULL
    UNION SELECT order_id, 'payment' FROM shop_orders ANTI JOIN payments USING (order_id)
    UNION SELECT order_id, 'payment' FROM payments
    WHERE payment_method NOT IN ('credit_card', 'bank_transfer', 'virtual_account', 'e_wallet', 'cod')
    UNION SELECT order_id, 'required' FROM shop_orders
    WHERE discount_amount IS NULL OR shipping_cost IS NULL OR is_flagged IS NULL
    UNION SELECT order_id, 'overflow' FROM shop_orders
    WHERE greatest(abs(total_amount), abs(discount_amount), abs(shipping_cost), abs(net_amount)) >= 10000000000
    UNION SELECT order_id, 'overflow' FROM order_items WHERE abs(unit_price) >= 10000000000
)
SELECT order_id, rule_name, order_date, net_amount, is_flagged FROM broken JOIN shop_orders USING (order_id)
