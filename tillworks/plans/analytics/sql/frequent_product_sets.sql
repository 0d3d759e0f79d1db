-- with: basket_members
WITH needed AS (SELECT greatest(10, count(DISTINCT order_id) / 2000) FROM basket_members),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM basket_members AS a
    JOIN basket_members AS b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= (FROM needed)
),
threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS ids
    FROM twos
    JOIN basket_members USING (order_id)
    WHERE twos.ids[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= (FROM needed)
),
fours AS (
    SELECT order_id, list_append(threes.ids, product_id) AS ids
    FROM threes
    JOIN basket_members USING (order_id)
    WHERE threes.ids[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY threes.ids, product_id) >= (FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
