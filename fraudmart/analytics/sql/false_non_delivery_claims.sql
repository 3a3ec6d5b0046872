SELECT
    refund_id, order_id, customer_id, refund_amount, created_at, shipment_id, delivered_at,
    delivery_proof IS NOT NULL AS has_proof
FROM refund_records JOIN shipments USING (order_id)
WHERE refund_category = 'not_received' AND shipping_status = 'delivered' AND delivered_at <= created_at
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY delivered_at DESC, shipment_id DESC) = 1
