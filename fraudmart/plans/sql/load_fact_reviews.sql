SELECT
    review_id, source_product_id, source_customer_id,
    CAST(strftime(reviewed_at, '%Y%m%d') AS INTEGER) AS date_key,
    d.device_fingerprint, rating, review_source, is_verified, r.is_flagged
FROM product_reviews r
JOIN ${load_dim_customer} c ON c.source_customer_id = r.customer_id
JOIN ${load_dim_product} p ON p.source_product_id = r.product_id
LEFT JOIN ${load_dim_device} d ON d.device_fingerprint = r.device_fingerprint
WHERE year(reviewed_at) IN (2025, 2026)
    AND rating BETWEEN 1 AND 5
    AND review_source IS NOT NULL AND is_verified IS NOT NULL AND r.is_flagged IS NOT NULL
