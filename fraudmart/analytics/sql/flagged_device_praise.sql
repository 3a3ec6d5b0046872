SELECT review_id, product_id, customer_id, device_fingerprint, rating, reviewed_at, is_flagged
FROM product_reviews
SEMI JOIN (FROM ${best_registrations} WHERE is_flagged) USING (device_fingerprint)
WHERE rating IN (4, 5)
