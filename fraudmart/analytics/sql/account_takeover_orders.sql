SELECT
    o.order_id, o.customer_id, o.order_date, o.device_fingerprint, o.shipping_city, o.net_amount, o.is_flagged,
    count(*) AS earlier_orders,
    max(h.order_date) AS previous_order_date,
    (
        SELECT count(DISTINCT d.customer_id) FROM shop_orders d
        WHERE d.device_fingerprint = o.device_fingerprint AND d.order_date < o.order_date
    ) AS earlier_device_accounts
FROM shop_orders o JOIN shop_orders h ON h.customer_id = o.customer_id AND h.order_date < o.order_date
WHERE o.device_fingerprint <> '' AND o.shipping_city <> ''
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING count(*) >= 3
    AND count(*) FILTER (h.device_fingerprint = o.device_fingerprint OR h.shipping_city = o.shipping_city) = 0
