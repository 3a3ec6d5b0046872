WITH valued AS (
    SELECT
        *,
        CASE discount_type
            WHEN 'percentage' THEN round(CAST(total_amount AS DECIMAL(20, 2)) * discount_value * 0.01, 2)
            WHEN 'fixed' THEN discount_value
        END AS value
    FROM shop_orders JOIN promo_codes USING (promo_id)
)
SELECT
    order_id, promo_id, total_amount, discount_amount,
    CAST(least(value, max_discount, total_amount) AS DECIMAL(25, 2)) AS allowed_discount,
    CAST(discount_amount - allowed_discount AS DECIMAL(25, 2)) AS excess_discount
FROM valued
WHERE value IS NOT NULL AND excess_discount > 0
