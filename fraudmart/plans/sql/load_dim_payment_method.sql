WITH channels AS (
    SELECT DISTINCT
        payment_method,
        payment_provider,
        CASE payment_method
            WHEN 'credit_card' THEN 'card'
            WHEN 'bank_transfer' THEN 'transfer'
            WHEN 'virtual_account' THEN 'transfer'
            WHEN 'e_wallet' THEN 'digital'
            WHEN 'cod' THEN 'cash'
        END AS payment_type_category
    FROM payments JOIN shop_orders USING (order_id)
)
SELECT row_number() OVER (ORDER BY payment_method, payment_provider NULLS LAST) AS payment_method_id, *
FROM channels
WHERE payment_type_category IS NOT NULL
