WITH states AS (
    SELECT customer_id, corrected_at AS valid_from, full_name, city, province, account_type
    FROM (FROM customers UNION ALL BY NAME FROM customer_corrections)
    QUALIFY row_number() OVER (PARTITION BY customer_id, corrected_at ORDER BY correction_id DESC) = 1
),
openings AS (
    FROM states
    QUALIFY [full_name, city, province, account_type] IS DISTINCT FROM
        lag([full_name, city, province, account_type]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT
        customer_id, CAST(row_number() OVER in_order AS INTEGER) AS version, full_name, city, province, account_type,
        IF(version > 1, valid_from, NULL) AS valid_from, lead(openings.valid_from) OVER in_order AS valid_to
    FROM openings
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.*, count(order_id) AS order_count, count(*) FILTER (is_flagged) AS flagged_orders
FROM versions v
LEFT JOIN shop_orders o ON o.customer_id = v.customer_id
    AND order_date >= coalesce(valid_from, '-infinity') AND order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
