-- Items and payments are never corrected, so an order of which some lines are loaded has no others to release.
WITH loaded AS (
    SELECT 'fact_transactions' AS fact_name, order_id AS source_id, count(*) AS loaded_rows
    FROM ${load_fact_transactions} GROUP BY ALL
    UNION ALL SELECT 'fact_reviews', review_id, 1 FROM ${load_fact_reviews}
    UNION ALL SELECT 'fact_refunds', refund_id, 1 FROM ${load_fact_refunds}
)
SELECT
    fact_name, source_id,
    coalesce(IF(loaded_rows IS NULL, valid_rows, 0), 0) AS released_rows,
    offered_rows - coalesce(loaded_rows, valid_rows, 0) AS quarantined_rows,
    CAST(IF(released_rows > 0, amount, 0) AS DECIMAL(25, 2)) AS released_amount,
    IF(released_rows > 0, source_customer_id, NULL) AS source_customer_id,
    IF(released_rows > 0, date_key, NULL) AS date_key,
    IF(released_rows > 0, is_flagged, NULL) AS is_flagged
FROM ${repaired_fact_rows} LEFT JOIN loaded USING (fact_name, source_id)
WHERE released_rows + quarantined_rows > 0
