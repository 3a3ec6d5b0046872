SELECT order_id, customer_id, full_name, order_date, total_amount, net_amount, is_flagged
FROM shop_orders
ANTI JOIN order_items USING (order_id)
LEFT JOIN customers USING (customer_id)
