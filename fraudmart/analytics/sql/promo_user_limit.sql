SELECT
    promo_id, customer_id, promo_code,
    count(*) AS uses,
    usage_limit_per_user,
    uses - usage_limit_per_user AS excess_uses
FROM promo_usage JOIN promo_codes USING (promo_id)
WHERE customer_id IS NOT NULL
GROUP BY promo_id, customer_id, promo_code, usage_limit_per_user
HAVING uses > usage_limit_per_user
