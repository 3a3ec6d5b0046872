WITH RECURSIVE uses AS (
    FROM (
        SELECT customer_id, device_fingerprint FROM customer_devices
        UNION SELECT customer_id, device_fingerprint FROM shop_orders
    )
    WHERE customer_id IS NOT NULL AND device_fingerprint <> ''
), reached(customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM uses SEMI JOIN (FROM ${best_registrations} WHERE is_flagged) USING (device_fingerprint)
    UNION ALL
    SELECT there.customer_id, min(frontier.hops) + 1, min(frontier.nearest_source_id)
    FROM reached frontier
    JOIN uses here USING (customer_id)
    JOIN uses there USING (device_fingerprint)
    WHERE there.customer_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY there.customer_id
)
FROM reached
