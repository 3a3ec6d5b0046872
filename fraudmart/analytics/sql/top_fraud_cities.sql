WITH cities AS (
    SELECT
        fraud_type, city,
        CAST(sum(total_transactions) AS BIGINT) AS n,
        CAST(sum(flagged_transactions) AS BIGINT) AS flagged,
        CAST(sum(fraud_amount) AS DECIMAL(25, 2)) AS fraud_amount,
        CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
    FROM ${daily_fraud_summary}
    GROUP BY fraud_type, city
)
SELECT
    fraud_type,
    CAST(row_number() OVER (PARTITION BY fraud_type ORDER BY fraud_rate DESC, city) AS INTEGER) AS city_rank,
    city, n, flagged, fraud_amount, fraud_rate
FROM cities
QUALIFY city_rank <= 5
