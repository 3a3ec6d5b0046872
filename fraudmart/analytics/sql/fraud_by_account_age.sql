WITH aged AS (
    SELECT net_amount, is_flagged, CAST(order_date AS DATE) - CAST(registered_at AS DATE) AS days
    FROM shop_orders LEFT JOIN customers USING (customer_id)
)
SELECT
    CASE
        WHEN days IS NULL THEN 'unknown'
        WHEN days < 7 THEN 'under_7'
        WHEN days < 30 THEN 'under_30'
        WHEN days < 365 THEN 'under_365'
        ELSE 'older'
    END AS age_band,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount,
    CAST(coalesce(sum(net_amount) FILTER (is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
FROM aged
GROUP BY age_band
