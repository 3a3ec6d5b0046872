FROM customer_devices
QUALIFY row_number() OVER (PARTITION BY device_fingerprint ORDER BY device_type IS NULL, device_id) = 1
