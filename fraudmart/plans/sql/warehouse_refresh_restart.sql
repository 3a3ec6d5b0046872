WITH facts(fact_name, fact_rows, flagged_rows, total) AS (
    SELECT 'fact_transactions', count(*), count(*) FILTER (is_flagged), sum(net_amount)
    FROM ${load_fact_transactions}
    UNION ALL
    SELECT 'fact_reviews', count(*), count(*) FILTER (is_flagged), 0
    FROM ${load_fact_reviews}
    UNION ALL
    SELECT 'fact_refunds', count(*), count(*) FILTER (is_flagged), sum(refund_amount)
    FROM ${load_fact_refunds}
)
SELECT
    fact_name, fact_rows,
    fact_rows AS distinct_ids,
    flagged_rows,
    CAST(coalesce(total, 0) AS DECIMAL(25, 2)) AS amount,
    CAST(0 AS BIGINT) AS unresolved_rows,
    fact_rows AS summary_total
FROM facts
