SELECT
    usage_id, promo_id, customer_id, used_at,
    row_number() OVER (PARTITION BY promo_id ORDER BY used_at NULLS LAST, usage_id) AS use_number,
    usage_limit_total
FROM promo_usage JOIN promo_codes USING (promo_id)
QUALIFY use_number > usage_limit_total
