WITH marks AS (
    UNPIVOT (FROM ${order_risk_signals} JOIN (SELECT order_id, is_flagged FROM shop_orders) USING (order_id))
    ON ghost, bad_coordinates, city_mismatch, new_account, shared_device, has_promo
    INTO NAME signal_name VALUE holds
), tallies AS (
    SELECT
        signal_name,
        count(*) FILTER (holds) AS hits,
        count(*) FILTER (holds AND is_flagged) AS flagged_hits,
        count(*) FILTER (is_flagged) AS flagged
    FROM unnest(['ghost', 'bad_coordinates', 'city_mismatch', 'new_account', 'shared_device', 'has_promo'])
        AS signals(signal_name)
    LEFT JOIN marks USING (signal_name)
    GROUP BY signal_name
)
SELECT
    signal_name, hits, flagged_hits,
    CAST(coalesce((20000 * flagged_hits + hits) // nullif(2 * hits, 0), 0) * 0.0001 AS DECIMAL(5, 4))
        AS precision_rate,
    CAST(coalesce((20000 * flagged_hits + flagged) // nullif(2 * flagged, 0), 0) * 0.0001 AS DECIMAL(5, 4))
        AS recall_rate
FROM tallies
