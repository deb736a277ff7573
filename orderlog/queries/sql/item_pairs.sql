WITH baskets AS (
    SELECT order_id, item_name, count(*) OVER (PARTITION BY item_name) AS with_name
    FROM (SELECT DISTINCT order_id, item_name FROM {{paid_lines}})
)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS together,
       a.with_name AS baskets_a, b.with_name AS baskets_b,
       together * (SELECT count(DISTINCT order_id) FROM baskets) / baskets_a / baskets_b AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_name < b.item_name
GROUP BY item_a, item_b, baskets_a, baskets_b
