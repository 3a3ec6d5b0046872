SELECT
    refund_category,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    CAST(sum(refund_amount) AS DECIMAL(25, 2)) AS amount,
    CAST(coalesce(sum(refund_amount) FILTER (is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate,
    count(*) FILTER (refund_to_account <> bank_account) AS diverted
FROM refund_records LEFT JOIN customers USING (customer_id)
GROUP BY refund_category
