SELECT
    row_number() OVER (ORDER BY c.customer_id) AS customer_id,
    c.customer_id AS source_customer_id,
    full_name, city, province, account_type,
    true AS is_active,
    CAST(registered_at AS DATE) AS registered_date
FROM customers c
WHERE account_type IS NOT NULL AND registered_at IS NOT NULL
