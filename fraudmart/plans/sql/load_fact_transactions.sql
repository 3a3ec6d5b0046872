SELECT
    row_number() OVER (
        ORDER BY order_item_id IS NULL, order_date, order_id, order_item_id, t.payment_method, t.payment_provider
    ) AS transaction_id,
    order_id, source_customer_id, source_product_id,
    CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
    l.city, l.province, t.payment_method, t.payment_provider, d.device_fingerprint,
    coalesce(t.quantity, 1) AS quantity,
    CAST(coalesce(t.unit_price, t.total_amount) AS DECIMAL(12, 2)) AS unit_price,
    CAST(t.total_amount AS DECIMAL(12, 2)) AS total_amount,
    CAST(t.discount_amount AS DECIMAL(12, 2)) AS discount_amount,
    CAST(t.shipping_cost AS DECIMAL(12, 2)) AS shipping_cost,
    CAST(t.net_amount AS DECIMAL(12, 2)) AS net_amount,
    promo_id IS NOT NULL AS has_promo,
    promo_id, t.is_flagged
FROM ${extract_transactions} t
JOIN ${load_dim_customer} c ON c.source_customer_id = t.customer_id
JOIN ${load_dim_location} l ON l.city = t.shipping_city AND l.province IS NOT DISTINCT FROM t.shipping_province
LEFT JOIN ${load_dim_product} p ON p.source_product_id = t.product_id
LEFT JOIN ${load_dim_device} d ON d.device_fingerprint = t.device_fingerprint
WHERE year(order_date) IN (2025, 2026)
    AND t.payment_method IN ('credit_card', 'bank_transfer', 'virtual_account', 'e_wallet', 'cod')
    AND t.discount_amount IS NOT NULL AND t.shipping_cost IS NOT NULL AND t.is_flagged IS NOT NULL
    AND greatest(
        abs(t.total_amount), abs(t.discount_amount), abs(t.shipping_cost), abs(t.net_amount), abs(t.unit_price)
    ) < 10000000000
