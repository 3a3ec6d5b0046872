SELECT
    refund_to_account,
    count(*) AS refund_count,
    count(DISTINCT r.customer_id) AS customer_count,
    count(*) FILTER (is_flagged) AS flagged_refunds,
    CAST(sum(refund_amount) AS DECIMAL(25, 2)) AS amount
FROM refund_records r JOIN customers USING (customer_id)
WHERE refund_to_account <> bank_account
GROUP BY refund_to_account
