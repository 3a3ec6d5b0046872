SELECT row_number() OVER (ORDER BY reviewed_at NULLS LAST, review_id) AS export_position, *
FROM product_reviews
