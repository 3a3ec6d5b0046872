SELECT
    coalesce(c.city, 'Unknown') AS city,
    CAST(date_trunc('week', processed_at) AS DATE) AS week_start,
    count(*) AS refund_count,
    count(DISTINCT r.customer_id) AS customer_count,
    count(*) FILTER (is_flagged) AS flagged_refunds,
    CAST(sum(refund_amount) AS DECIMAL(25, 2)) AS amount
FROM refund_records r LEFT JOIN customers c USING (customer_id)
WHERE processed_at IS NOT NULL AND refund_amount >= 400000
GROUP BY 1, 2
HAVING refund_count >= 2
