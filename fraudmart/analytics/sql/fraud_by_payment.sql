WITH first_attempts AS (
    SELECT
        order_id, payment_method, payment_provider,
        CASE payment_method
            WHEN 'credit_card' THEN 'card'
            WHEN 'bank_transfer' THEN 'transfer'
            WHEN 'virtual_account' THEN 'transfer'
            WHEN 'e_wallet' THEN 'digital'
            WHEN 'cod' THEN 'cash'
        END AS payment_type_category
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_id) = 1
)
SELECT
    CAST(3 - bit_count(grouping(payment_type_category, payment_method, payment_provider)) AS INTEGER) AS group_level,
    payment_type_category, payment_method, payment_provider,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount,
    CAST(coalesce(sum(net_amount) FILTER (is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
FROM shop_orders LEFT JOIN first_attempts USING (order_id)
GROUP BY ROLLUP (payment_type_category, payment_method, payment_provider)
HAVING n > 0
