WITH RECURSIVE nodes AS (
    SELECT c.category_id AS node, p.category_id AS parent
    FROM categories c LEFT JOIN categories p ON p.category_id = c.parent_category_id
), walk AS (
    SELECT node, node AS ancestor, parent FROM nodes
    UNION
    SELECT walk.node, nodes.node, nodes.parent FROM walk JOIN nodes ON nodes.node = walk.parent
), places AS (
    SELECT node, max(ancestor) FILTER (parent IS NULL) AS root_id, CAST(count(*) - 1 AS INTEGER) AS depth
    FROM walk
    GROUP BY node
), lines AS (
    SELECT ancestor, is_flagged, subtotal
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN products USING (product_id)
    JOIN walk ON walk.node = category_id
)
SELECT
    node AS category_id, root_id, depth,
    count(ancestor) AS line_count,
    count(*) FILTER (is_flagged) AS flagged_lines,
    CAST(coalesce(sum(subtotal), 0) AS DECIMAL(25, 2)) AS amount
FROM places LEFT JOIN lines ON ancestor = node
GROUP BY node, root_id, depth
