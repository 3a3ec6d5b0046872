SELECT
    IF(o.device_fingerprint IS NOT NULL AND device_id IS NULL, false, d.is_flagged) AS device_flagged,
    device_type,
    count(*) AS n,
    count(*) FILTER (o.is_flagged) AS flagged,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount,
    CAST(coalesce(sum(net_amount) FILTER (o.is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
FROM shop_orders o LEFT JOIN ${best_registrations} d USING (device_fingerprint)
GROUP BY device_flagged, device_type
