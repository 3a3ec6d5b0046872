WITH events AS (
    SELECT date_key, city, 'transaction_fraud' AS fraud_type, net_amount AS amount, is_flagged
    FROM ${load_fact_transactions}
    UNION ALL
    SELECT date_key, 'ALL', 'fake_review', 0, is_flagged
    FROM ${load_fact_reviews}
    UNION ALL
    SELECT date_key, coalesce(city, 'Unknown'), 'refund_abuse', refund_amount, is_flagged
    FROM ${load_fact_refunds} JOIN customers ON customer_id = source_customer_id
)
SELECT
    date_key, city, fraud_type,
    count(*) AS total_transactions,
    count(*) FILTER (is_flagged) AS flagged_transactions,
    CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
    CAST(coalesce(sum(amount) FILTER (is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged_transactions + count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
FROM events
GROUP BY date_key, city, fraud_type
