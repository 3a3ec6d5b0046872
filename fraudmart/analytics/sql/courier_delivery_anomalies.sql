WITH parcels AS (
    SELECT
        courier,
        delivery_proof IS NULL AS no_proof,
        delivered_at IS NULL AS no_time,
        delivered_at < shipped_at OR delivered_at < order_date AS too_early,
        o.order_id IS NULL OR status = 'cancelled' AS no_order
    FROM shipments LEFT JOIN shop_orders o USING (order_id)
    WHERE shipping_status = 'delivered'
)
SELECT
    courier,
    count(*) AS delivered,
    count(*) FILTER (no_proof) AS without_proof,
    count(*) FILTER (no_time) AS without_time,
    count(*) FILTER (too_early) AS impossible_time,
    count(*) FILTER (no_order) AS without_live_order,
    count(*) FILTER (no_proof OR no_time OR too_early OR no_order) AS doubtful,
    CAST((20000 * doubtful + delivered) // (2 * delivered) * 0.0001 AS DECIMAL(5, 4)) AS doubtful_rate
FROM parcels
GROUP BY courier
