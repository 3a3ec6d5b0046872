SELECT
    order_id, promo_id, order_date, total_amount,
    CAST(order_date AS DATE) < CAST(valid_from AS DATE) AS too_early,
    CAST(order_date AS DATE) > CAST(valid_until AS DATE) AS too_late,
    coalesce(total_amount < min_purchase, false) AS below_minimum
FROM shop_orders JOIN promo_codes USING (promo_id)
WHERE too_early OR too_late OR below_minimum
