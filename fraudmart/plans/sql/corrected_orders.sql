SELECT * EXCLUDE (correction_id, corrected_at, received_at)
FROM (FROM main.shop_orders UNION ALL BY NAME FROM order_corrections)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
