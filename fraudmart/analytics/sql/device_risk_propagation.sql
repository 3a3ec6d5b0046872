WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, device_fingerprint FROM shop_orders WHERE device_fingerprint <> ''
), buyers AS (
    SELECT customer_id, count(*) FILTER (is_flagged) / count(*) AS own_rate
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), risks(iteration, customer_id, own_rate, risk) AS (
    SELECT 0, customer_id, own_rate, own_rate FROM buyers
    UNION ALL
    SELECT iteration + 1, customer_id, own_rate, coalesce(own_rate / 2 + avg(device_risk) / 2, own_rate)
    FROM risks
    LEFT JOIN uses USING (customer_id)
    LEFT JOIN (
        SELECT device_fingerprint, avg(risk) AS device_risk
        FROM risks JOIN uses USING (customer_id)
        GROUP BY device_fingerprint
    ) USING (device_fingerprint)
    WHERE iteration < 10
    GROUP BY iteration, customer_id, own_rate
)
SELECT customer_id, own_rate, risk FROM risks WHERE iteration = 10
