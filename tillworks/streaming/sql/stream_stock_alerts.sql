-- with: catalog_readings
WITH levels AS (
    SELECT *, if(rating < 4 OR stock >= 30, 'OK', if(stock < 10, 'CRITICO', 'BAJO')) AS new_level
    FROM catalog_readings
)
SELECT
    page_id,
    pos,
    product_id,
    stock,
    lag(new_level, 1, 'OK') OVER (PARTITION BY product_id ORDER BY recency DESC) AS old_level,
    new_level
FROM levels
QUALIFY old_level <> new_level
