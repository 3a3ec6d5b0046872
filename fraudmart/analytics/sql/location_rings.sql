SELECT
    shipping_city, shipping_province, device_fingerprint,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS order_count,
    count(*) FILTER (is_flagged) AS flagged_orders,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount
FROM shop_orders
WHERE shipping_city IS NOT NULL AND device_fingerprint IS NOT NULL
GROUP BY shipping_city, shipping_province, device_fingerprint
HAVING customer_count >= 2
