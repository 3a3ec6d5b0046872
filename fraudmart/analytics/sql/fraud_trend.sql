WITH days AS (
    SELECT
        fraud_type, date_key,
        CAST(sum(total_transactions) AS BIGINT) AS n,
        CAST(sum(flagged_transactions) AS BIGINT) AS flagged
    FROM ${daily_fraud_summary}
    GROUP BY fraud_type, date_key
)
SELECT
    *,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate,
    CAST(sum(n) OVER last_week AS BIGINT) AS n_7d,
    CAST(sum(flagged) OVER last_week AS BIGINT) AS flagged_7d,
    CAST((20000 * flagged_7d + n_7d) // (2 * n_7d) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate_7d
FROM days
WINDOW last_week AS (
    PARTITION BY fraud_type ORDER BY strptime(CAST(date_key AS VARCHAR), '%Y%m%d') RANGE INTERVAL 6 DAYS PRECEDING
)
