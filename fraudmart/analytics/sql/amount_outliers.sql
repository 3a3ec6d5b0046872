SELECT
    order_id, customer_id, order_date, net_amount,
    count(*) OVER earlier AS prior_orders,
    CAST(sum(net_amount) OVER earlier AS DOUBLE) / prior_orders AS prior_mean
FROM shop_orders
WHERE customer_id IS NOT NULL
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY prior_orders >= 3 AND net_amount * prior_orders > 2 * sum(net_amount) OVER earlier
