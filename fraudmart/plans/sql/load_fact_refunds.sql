SELECT
    refund_id, order_id, source_customer_id,
    CAST(strftime(processed_at, '%Y%m%d') AS INTEGER) AS date_key,
    payment_method, payment_provider,
    CAST(r.refund_amount AS DECIMAL(12, 2)) AS refund_amount,
    refund_category, refund_reason,
    coalesce(refund_to_account <> customer_bank_account, false) AS refund_to_different_account,
    is_flagged
FROM (FROM ${extract_refunds} QUALIFY count(*) OVER (PARTITION BY refund_id) = 1) r
JOIN ${load_dim_customer} c ON c.source_customer_id = r.customer_id
WHERE year(processed_at) IN (2025, 2026)
    AND payment_method IN ('credit_card', 'bank_transfer', 'virtual_account', 'e_wallet', 'cod')
    AND refund_category IS NOT NULL AND is_flagged IS NOT NULL
    AND abs(r.refund_amount) < 10000000000
