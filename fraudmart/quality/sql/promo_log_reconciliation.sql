WITH logged AS (
    SELECT promo_id, order_id, count(*) AS entries FROM promo_usage WHERE order_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT promo_id, order_id, 1 FROM promo_usage WHERE order_id IS NULL
)
SELECT
    promo_id,
    count(*) AS uses,
    count(*) - count(entries) AS unlogged_uses,
    CAST(coalesce(sum(discount_amount) FILTER (entries IS NULL), 0) AS DECIMAL(25, 2)) AS unlogged_discount,
    count(*) - count(order_date) AS unbacked_uses,
    CAST(coalesce(sum(entries - 1), 0) AS BIGINT) AS repeated_entries
FROM shop_orders FULL JOIN logged USING (promo_id, order_id)
WHERE promo_id IS NOT NULL OR entries IS NOT NULL
GROUP BY promo_id
