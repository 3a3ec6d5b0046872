WITH transactions AS ${load_fact_transactions},
reviews AS ${load_fact_reviews},
refunds AS ${load_fact_refunds}
SELECT
    (SELECT count(*) FROM ${load_dim_customer}) AS dim_customer,
    (SELECT count(*) FROM ${load_dim_product}) AS dim_product,
    DATE '2026-12-31' - DATE '2025-01-01' + 1 AS dim_date,
    (SELECT count(*) FROM ${load_dim_location}) AS dim_location,
    (SELECT count(*) FROM ${load_dim_payment_method}) AS dim_payment_method,
    (SELECT count(*) FROM ${load_dim_device}) AS dim_device,
    (SELECT count(*) FROM transactions) AS fact_transactions,
    (SELECT count(*) FROM reviews) AS fact_reviews,
    (SELECT count(*) FROM refunds) AS fact_refunds,
    (SELECT count(*) FROM ${daily_fraud_summary}) AS agg_daily_fraud_summary,
    (SELECT count(*) FROM transactions WHERE is_flagged) AS flagged_transactions,
    (SELECT count(*) FROM reviews WHERE is_flagged) AS flagged_reviews,
    (SELECT count(device_fingerprint) FROM reviews) AS reviews_with_device,
    (SELECT coalesce(min(date_key) || ' to ' || max(date_key), 'None to None') FROM refunds) AS refund_date_range,
    (SELECT count(*) FROM refunds WHERE refund_to_different_account) AS refunds_to_diff_account,
    (SELECT CAST(coalesce(sum(net_amount), 0) AS DOUBLE) FROM transactions) AS total_revenue
