-- with: readable_pages
WITH elements AS (
    SELECT
        page_id,
        fetch_id,
        fetched_at,
        (generate_subscripts(records, 1) - 1)::INTEGER AS pos,
        unnest(records) AS record
    FROM readable_pages
)
SELECT
    * EXCLUDE (record),
    CASE WHEN json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '$.id' AS BIGINT)
    END AS product_id,
    CASE
        WHEN product_id IS NULL THEN NULL
        WHEN NOT json_exists(record, '$.stock') THEN 0
        WHEN json_type(record, '$.stock') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.stock' AS INTEGER)
    END AS stock,
    CASE
        WHEN product_id IS NULL THEN NULL
        WHEN NOT json_exists(record, '$.rating') THEN 0.00
        WHEN json_type(record, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(record ->> '$.rating' AS DECIMAL(3, 2))
    END AS rating,
    CASE
        WHEN product_id IS NULL THEN NULL
        WHEN NOT json_exists(record, '$.weight') THEN 0.00
        WHEN json_type(record, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(record ->> '$.weight' AS DECIMAL(8, 2))
    END AS weight,
    stock IS NOT NULL AND rating IS NOT NULL AND weight IS NOT NULL AS valid
FROM elements
