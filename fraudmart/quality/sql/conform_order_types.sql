WITH narrowed AS (
    SELECT
        order_id,
        CAST(IF(abs(total_amount) < 10000000000, total_amount, NULL) AS DECIMAL(12, 2)) AS total_amount,
        CAST(IF(abs(discount_amount) < 10000000000, discount_amount, NULL) AS DECIMAL(12, 2)) AS discount_amount,
        CAST(IF(abs(shipping_cost) < 10000000000, shipping_cost, NULL) AS DECIMAL(12, 2)) AS shipping_cost,
        CAST(IF(abs(net_amount) < 10000000000, net_amount, NULL) AS DECIMAL(12, 2)) AS net_amount,
        CAST(IF(abs(shipping_lat) < 999.9999995, round(shipping_lat, 6), NULL) AS DECIMAL(9, 6)) AS shipping_lat,
        CAST(IF(abs(shipping_lng) < 999.9999995, round(shipping_lng, 6), NULL) AS DECIMAL(9, 6)) AS shipping_lng,
        IF(length(device_fingerprint) <= 64, device_fingerprint, NULL) AS device_fingerprint,
        IF(length(ip_address) <= 45, ip_address, NULL) AS ip_address
    FROM shop_orders
)
SELECT
    n.*,
    concat_ws(
        ',',
        IF(n.total_amount IS NULL AND o.total_amount IS NOT NULL, 'total_amount', NULL),
        IF(n.discount_amount IS NULL AND o.discount_amount IS NOT NULL, 'discount_amount', NULL),
        IF(n.shipping_cost IS NULL AND o.shipping_cost IS NOT NULL, 'shipping_cost', NULL),
        IF(n.net_amount IS NULL AND o.net_amount IS NOT NULL, 'net_amount', NULL),
        IF(n.shipping_lat IS NULL AND o.shipping_lat IS NOT NULL, 'shipping_lat', NULL),
        IF(n.shipping_lng IS NULL AND o.shipping_lng IS NOT NULL, 'shipping_lng', NULL),
        IF(n.device_fingerprint IS NULL AND o.device_fingerprint IS NOT NULL, 'device_fingerprint', NULL),
        IF(n.ip_address IS NULL AND o.ip_address IS NOT NULL, 'ip_address', NULL)
    ) AS misfits
FROM narrowed n JOIN shop_orders o USING (order_id)
