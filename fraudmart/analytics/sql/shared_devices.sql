SELECT
    device_fingerprint,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS order_count,
    count(*) FILTER (is_flagged) AS flagged_orders,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM shop_orders
WHERE device_fingerprint IS NOT NULL
GROUP BY device_fingerprint
HAVING customer_count >= 2
