SELECT
    grain,
    CAST(date_trunc(grain, order_date) AS DATE) AS period_start,
    count(*) AS n,
    count(*) FILTER (is_flagged) AS flagged,
    CAST(sum(net_amount) AS DECIMAL(25, 2)) AS amount,
    CAST(coalesce(sum(net_amount) FILTER (is_flagged), 0) AS DECIMAL(25, 2)) AS fraud_amount,
    CAST((20000 * flagged + n) // (2 * n) * 0.0001 AS DECIMAL(5, 4)) AS fraud_rate
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM shop_orders)
GROUP BY grain, period_start
