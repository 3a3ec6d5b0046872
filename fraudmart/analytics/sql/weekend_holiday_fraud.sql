WITH days AS (
    SELECT
        *,
        isodow(order_date) >= 6 AS is_weekend,
        CAST(order_date AS DATE)
            IN ('2025-01-01', '2025-01-29', '2025-03-31', '2025-04-01', '2025-05-01', '2025-05-29', '2025-06-01')
            AS is_holiday
    FROM shop_orders
)
SELECT
    is_weekend, is_holiday,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount,
    CAST(coalesce(sum(net_amount) FILTER (is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
FROM days
GROUP BY CUBE (is_weekend, is_holiday)
HAVING n > 0
