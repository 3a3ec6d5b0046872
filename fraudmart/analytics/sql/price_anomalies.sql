SELECT
    order_item_id, order_id, product_id, unit_price, base_price,
    CAST(unit_price - base_price AS DOUBLE) / CAST(nullif(base_price, 0) AS DOUBLE) AS deviation
FROM order_items JOIN products USING (product_id)
WHERE 100 * abs(unit_price - base_price) > 8 * abs(base_price)
