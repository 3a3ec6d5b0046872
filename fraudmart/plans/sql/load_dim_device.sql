WITH registered AS (
    SELECT device_fingerprint, device_type, os, browser, ip_address, is_flagged FROM ${best_registrations}
), only_ordered AS (
    SELECT device_fingerprint, ip_address, false AS is_flagged
    FROM shop_orders ANTI JOIN customer_devices USING (device_fingerprint)
    QUALIFY row_number() OVER (PARTITION BY device_fingerprint ORDER BY order_date, order_id) = 1
), only_reviewed AS (
    SELECT DISTINCT device_fingerprint, false AS is_flagged
    FROM product_reviews
    ANTI JOIN customer_devices USING (device_fingerprint)
    ANTI JOIN shop_orders USING (device_fingerprint)
), devices AS (
    SELECT *, array_to_string(string_split(nullif(ip_address, 'nan'), '.')[1:3], '.') AS ip_prefix
    FROM (FROM registered UNION ALL BY NAME FROM only_ordered UNION ALL BY NAME FROM only_reviewed)
)
SELECT
    row_number() OVER (ORDER BY device_fingerprint) AS device_id,
    device_fingerprint, device_type, os, browser, ip_address, ip_prefix, is_flagged
FROM devices
WHERE is_flagged IS NOT NULL
    AND length(device_fingerprint) <= 64
    AND (length(device_type) > 30 OR length(ip_address) > 45 OR length(ip_prefix) > 15) IS NOT TRUE
