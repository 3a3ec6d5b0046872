SELECT products.*, own.category_name, coalesce(above.category_name, own.category_name) AS parent_category
FROM products
LEFT JOIN categories own USING (category_id)
LEFT JOIN categories above ON above.category_id = own.parent_category_id
