WITH
    customers AS ${corrected_customers},
    shop_orders AS ${corrected_orders},
    product_reviews AS ${corrected_reviews},
    refund_records AS ${corrected_refunds},
    valid AS (
        SELECT 'fact_transactions' AS fact_name, order_id AS source_id, net_amount, source_customer_id, date_key, is_flagged
        FROM ${load_fact_transactions}
        UNION ALL
        SELECT 'fact_reviews', review_id, 0, source_customer_id, date_key, is_flagged FROM ${load_fact_reviews}
        UNION ALL
        SELECT 'fact_refunds', refund_id, refund_amount, source_customer_id, date_key, is_flagged FROM ${load_fact_refunds}
    ),
    offered AS (
        SELECT 'fact_transactions' AS fact_name, order_id AS source_id FROM ${extract_transactions}
        UNION ALL
        SELECT 'fact_reviews', review_id FROM product_reviews
        WHERE customer_id IN (SELECT source_customer_id FROM ${load_dim_customer})
            AND product_id IN (SELECT source_product_id FROM ${load_dim_product})
        UNION ALL
        SELECT 'fact_refunds', refund_id FROM refund_records
        WHERE customer_id IN (SELECT source_customer_id FROM ${load_dim_customer})
    )
SELECT *
FROM (SELECT *, count(*) AS offered_rows FROM offered GROUP BY ALL)
LEFT JOIN (SELECT * EXCLUDE (net_amount), count(*) AS valid_rows, sum(net_amount) AS amount FROM valid GROUP BY ALL)
    USING (fact_name, source_id)
