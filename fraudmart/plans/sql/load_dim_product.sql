SELECT
    row_number() OVER (ORDER BY p.product_id) AS product_id,
    p.product_id AS source_product_id,
    product_name, category_name,
    parent_category AS subcategory_name,
    CAST(p.base_price AS DECIMAL(12, 2)) AS base_price,
    true AS is_active
FROM ${categorized_products} p
WHERE p.product_id IN (SELECT product_id FROM order_items JOIN shop_orders USING (order_id))
    AND abs(p.base_price) < 10000000000
