-- with: catalog_readings
SELECT
    product_id,
    coalesce(fresh.stock, stored.stock) AS stock,
    coalesce(fresh.rating, stored.rating) AS rating,
    coalesce(fresh.weight, stored.weight) AS weight,
    CASE
        WHEN stored.stock IS NULL THEN 'INSERTED'
        WHEN fresh.stock <> stored.stock OR fresh.rating <> stored.rating
            OR fresh.weight <> stored.weight THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS action
FROM shop_product_details AS stored
FULL JOIN (SELECT * FROM catalog_readings WHERE recency = 1) AS fresh USING (product_id)
