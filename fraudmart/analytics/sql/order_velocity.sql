SELECT
    order_id, customer_id, order_date,
    count(*) OVER last_day AS orders_24h,
    CAST(sum(net_amount) OVER last_day AS DECIMAL(25, 2)) AS amount_24h
FROM shop_orders
WHERE customer_id IS NOT NULL
WINDOW last_day AS (PARTITION BY customer_id ORDER BY order_date RANGE INTERVAL 24 HOURS PRECEDING)
QUALIFY orders_24h >= 3
