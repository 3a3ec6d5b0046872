WITH weighted AS (
    SELECT
        *,
        (SELECT greatest(count(*), 1) FROM order_items WHERE order_id = o.order_id)
            * (SELECT greatest(count(*), 1) FROM payments WHERE order_id = o.order_id)
            * (SELECT greatest(count(*), 1) FROM shipments WHERE order_id = o.order_id) AS weight,
        CAST(is_flagged IS TRUE AS INTEGER) AS flag
    FROM shop_orders o
)
SELECT
    CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
    count(*) AS order_count,
    CAST(sum(weight) AS BIGINT) AS line_count,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS order_revenue,
    CAST(sum(net_amount * weight) AS DECIMAL(25, 2)) AS line_revenue,
    CAST((20000 * sum(flag) + order_count) // (2 * order_count) * 0.0001 AS DECIMAL(5, 4)) AS order_fraud_rate,
    CAST((20000 * sum(flag * weight) + line_count) // (2 * line_count) * 0.0001 AS DECIMAL(5, 4)) AS line_fraud_rate
FROM weighted
GROUP BY date_key
