WITH earliest AS (
    FROM shop_orders
    WHERE shipping_city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipping_city, shipping_province ORDER BY order_date, order_id) = 1
)
SELECT
    row_number() OVER (ORDER BY shipping_city, shipping_province NULLS LAST) AS location_id,
    shipping_city AS city,
    shipping_province AS province,
    CAST(NULL AS VARCHAR) AS postal_code,
    CAST(round(shipping_lat, 6) AS DECIMAL(9, 6)) AS latitude,
    CAST(round(shipping_lng, 6) AS DECIMAL(9, 6)) AS longitude,
    coalesce(shipping_lng IS NOT NULL AND abs(shipping_lat) > 0.1, false) AS is_valid_coordinates
FROM earliest
WHERE coalesce(greatest(abs(shipping_lat), abs(shipping_lng)), 0) < 999.9999995
