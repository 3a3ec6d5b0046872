SELECT
    order_id,
    count(DISTINCT promo_id) AS promo_count,
    count(DISTINCT promo_id) FILTER (NOT can_stack) AS exclusive_promos
FROM promo_usage JOIN promo_codes USING (promo_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING promo_count > 1 AND exclusive_promos > 0
