WITH RECURSIVE uses(customer_id, kind, value) AS (
    SELECT customer_id, 'device', device_fingerprint FROM customer_devices
    UNION SELECT customer_id, 'device', device_fingerprint FROM shop_orders
    UNION SELECT customer_id, 'device', device_fingerprint FROM product_reviews
    UNION SELECT customer_id, 'account', refund_to_account FROM refund_records
), neighbours AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM uses a JOIN uses b USING (kind, value)
    WHERE value <> '' AND a.customer_id <> b.customer_id
), reach(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM neighbours GROUP BY customer_id HAVING customer_id < min(other)
    UNION
    SELECT other, origin FROM reach JOIN neighbours USING (customer_id)
), members AS (
    SELECT
        customer_id,
        min(origin) AS ring_id,
        (SELECT count(*) FROM shop_orders o WHERE o.customer_id = reach.customer_id AND is_flagged) AS flagged
    FROM reach
    GROUP BY customer_id
)
SELECT
    customer_id, ring_id,
    count(*) OVER (PARTITION BY ring_id) AS ring_size,
    CAST(sum(flagged) OVER (PARTITION BY ring_id) AS BIGINT) AS ring_flagged_orders
FROM members
