SELECT order_id, customer_id, city AS home_city, shipping_city, net_amount, is_flagged
FROM shop_orders JOIN customers USING (customer_id)
WHERE city <> shipping_city
