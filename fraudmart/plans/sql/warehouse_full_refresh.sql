WITH loaded_customers AS (SELECT source_customer_id AS customer_id FROM ${load_dim_customer}),
loaded_products AS (SELECT source_product_id AS product_id FROM ${load_dim_product}),
candidates AS (
    SELECT table_name, row_count FROM ${staged_star_sizes} WHERE table_name NOT IN ('fact_reviews', 'fact_refunds')
    UNION ALL
    SELECT 'fact_reviews', count(*)
    FROM product_reviews JOIN loaded_customers USING (customer_id) JOIN loaded_products USING (product_id)
    UNION ALL
    SELECT 'fact_refunds', count(*) FROM refund_records JOIN loaded_customers USING (customer_id)
), loaded AS (
    UNPIVOT ${warehouse_quality_report} ON COLUMNS('^(dim|fact|agg)_') INTO NAME table_name VALUE loaded_rows
)
SELECT table_name, loaded_rows, coalesce(row_count - loaded_rows, 0) AS quarantined_rows
FROM loaded LEFT JOIN candidates USING (table_name)
