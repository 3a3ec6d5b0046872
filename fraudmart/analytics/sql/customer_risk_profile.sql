SELECT c.customer_id, ordered.*, reviewed.*, refunded.*
FROM customers c, LATERAL (
    SELECT
        count(*) AS order_count,
        count(*) FILTER (is_flagged) AS flagged_orders,
        count(promo_id) AS promo_orders,
        count(DISTINCT device_fingerprint) AS device_count,
        CAST(coalesce(sum(net_amount), 0) AS DECIMAL(25, 2)) AS order_amount,
        max(order_date) AS last_order_date
    FROM shop_orders WHERE customer_id = c.customer_id
) ordered, LATERAL (
    SELECT count(*) AS review_count, count(*) FILTER (is_flagged) AS flagged_reviews
    FROM product_reviews WHERE customer_id = c.customer_id
) reviewed, LATERAL (
    SELECT
        count(*) AS refund_count,
        count(*) FILTER (is_flagged) AS flagged_refunds,
        count(*) FILTER (refund_to_account <> c.bank_account) AS diverted_refunds,
        CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(25, 2)) AS refund_amount
    FROM refund_records WHERE customer_id = c.customer_id
) refunded
