WITH documents AS (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM feed_pages
)
SELECT
    * EXCLUDE (document),
    try_cast(document ->> '$.total' AS BIGINT) AS total,
    json_extract(document, '$.products[*]') AS records
FROM documents
WHERE json_type(document, '$.products') = 'ARRAY'
    AND json_type(document, '$.total') IN ('BIGINT', 'UBIGINT')
    AND total IS NOT NULL
