SELECT
    promo_id, device_fingerprint,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS uses,
    count(*) FILTER (is_flagged) AS flagged_uses,
    count(DISTINCT order_id) AS order_count
FROM promo_usage
WHERE promo_id IS NOT NULL AND device_fingerprint IS NOT NULL
GROUP BY promo_id, device_fingerprint
HAVING customer_count >= 2
