SELECT
    CAST(3 - bit_count(grouping(account_type, province, city)) AS INTEGER) AS group_level,
    account_type, province, city,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount,
    CAST(coalesce(sum(net_amount) FILTER (is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
FROM shop_orders LEFT JOIN customers USING (customer_id)
GROUP BY ROLLUP (account_type, province, city)
HAVING n > 0
