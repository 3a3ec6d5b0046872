WITH signals AS (
    SELECT
        order_id,
        NOT EXISTS (FROM order_items WHERE order_id = o.order_id) AS ghost,
        shipping_lat IS NULL OR shipping_lng IS NULL OR abs(shipping_lat) <= 0.1 AS bad_coordinates,
        coalesce(shipping_city <> city, false) AS city_mismatch,
        coalesce(CAST(order_date AS DATE) - CAST(registered_at AS DATE) < 7, false) AS new_account,
        customer_count IS NOT NULL AS shared_device,
        promo_id IS NOT NULL AS has_promo
    FROM shop_orders o
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN ${shared_devices} USING (device_fingerprint)
)
SELECT
    *,
    ghost::INTEGER + bad_coordinates::INTEGER + city_mismatch::INTEGER + new_account::INTEGER
        + shared_device::INTEGER + has_promo::INTEGER AS signal_count
FROM signals
