SELECT
    source_account,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS payment_count,
    count(*) FILTER (payment_status = 'failed') AS failed_payments,
    count(*) FILTER (payments.is_flagged) AS flagged_payments,
    CAST(sum(amount) AS DECIMAL(25, 2)) AS amount
FROM payments LEFT JOIN shop_orders USING (order_id)
WHERE source_account <> ''
GROUP BY source_account
HAVING customer_count >= 2
