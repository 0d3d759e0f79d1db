WITH fits AS (
    SELECT
        category_id,
        count(*) AS line_count,
        CASE WHEN var_pop(x) >= 1e-12 THEN regr_slope(y, x) END AS slope,
        CASE WHEN var_pop(x) >= 1e-12 THEN regr_intercept(y, x) END AS height
    FROM (
        SELECT category_id, ln(unit_price::DOUBLE / price) AS x, ln(quantity) AS y
        FROM shop_order_items
        JOIN shop_products ON shop_products.id = product_id
        WHERE quantity > 0 AND unit_price > 0 AND price > 0
            AND category_id IN (SELECT id FROM shop_categories)
    )
    GROUP BY category_id
)
SELECT
    category_id,
    line_count,
    if(abs(slope) <= 1e-9, 0, slope) AS elasticity,
    if(abs(height) <= 1e-9, 0, height) AS intercept
FROM fits
