SELECT
    array_to_string(string_split(nullif(ip_address, 'nan'), '.')[1:3], '.') AS ip_prefix,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT device_fingerprint) AS device_count,
    count(*) AS order_count,
    count(*) FILTER (is_flagged) AS flagged_orders,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount
FROM shop_orders
WHERE ip_address <> 'nan'
GROUP BY ip_prefix
HAVING customer_count >= 3 AND device_count >= 2 AND flagged_orders >= 1
