-- with: catalog_readings
WITH changes AS (
    SELECT *
    FROM catalog_readings
    QUALIFY [stock, rating, weight] IS DISTINCT FROM
        lag([stock, rating, weight]) OVER (PARTITION BY product_id ORDER BY recency DESC)
)
SELECT
    product_id,
    row_number() OVER arrival AS version_no,
    stock,
    rating,
    weight,
    fetched_at AS valid_from,
    lead(fetched_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY product_id ORDER BY recency DESC)
