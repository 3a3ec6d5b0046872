SELECT
    order_id, customer_id, shipping_city, shipping_lat, shipping_lng,
    CASE
        WHEN shipping_lat IS NULL OR shipping_lng IS NULL THEN 'missing'
        WHEN abs(shipping_lat) <= 0.1 THEN 'near_zero'
    END AS reason,
    is_flagged
FROM shop_orders
WHERE reason IS NOT NULL
