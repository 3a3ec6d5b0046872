WITH totals AS (
    SELECT
        order_id, total_amount, net_amount,
        (SELECT CAST(sum(subtotal) AS DECIMAL(25, 2)) FROM order_items WHERE order_id = o.order_id) AS item_total,
        (
            SELECT CAST(sum(amount) AS DECIMAL(25, 2)) FROM payments
            WHERE order_id = o.order_id AND payment_status IN ('success', 'refunded')
        ) AS paid,
        (
            SELECT CAST(sum(refund_amount) AS DECIMAL(25, 2)) FROM refund_records
            WHERE order_id = o.order_id AND refund_status IN ('approved', 'processed')
        ) AS refunded
    FROM shop_orders o
)
SELECT
    *,
    coalesce(item_total <> total_amount, false) AS items_differ,
    coalesce(paid <> net_amount, false) AS payment_differs,
    coalesce(refunded > coalesce(paid, 0), false) AS over_refunded
FROM totals
WHERE items_differ OR payment_differs OR over_refunded
