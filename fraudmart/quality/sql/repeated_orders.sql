SELECT
    order_id,
    min(order_id) OVER (
        PARTITION BY
            customer_id, order_date, total_amount, discount_amount, shipping_cost, net_amount, promo_id,
            shipping_address, shipping_city, shipping_province, shipping_postal, shipping_lat, shipping_lng,
            shipping_method, notes, device_fingerprint, ip_address
    ) AS original_order_id,
    customer_id, order_date, net_amount, is_flagged
FROM shop_orders
QUALIFY order_id > original_order_id
