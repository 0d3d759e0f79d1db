-- with: export_records
-- Every field of a well-formed record, with its typed value as text, null if it is invalid.
WITH cells AS (
    SELECT
        * EXCLUDE (fields),
        fields[place] AS raw,
        if(regexp_full_match(raw, ' *[+-]?[0-9]+ *'), try_cast(raw AS BIGINT), NULL) AS whole,
        CASE WHEN regexp_full_match(raw, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(raw AS DECIMAL(18, 2))
        END AS amount
    FROM export_records
    JOIN export_columns USING (table_name)
    WHERE fields IS NOT NULL
)
SELECT
    * EXCLUDE (whole, amount),
    CASE
        WHEN kind = 'text' AND length(raw) <= size THEN raw
        WHEN kind = 'bigint' THEN whole::VARCHAR
        WHEN kind = 'int' THEN try_cast(whole AS INTEGER)::VARCHAR
        WHEN kind = 'unsigned' THEN try_cast(whole AS UINTEGER)::VARCHAR
        WHEN kind = 'decimal' AND abs(amount) < 10 ** (size - 2) THEN amount::VARCHAR
        WHEN kind = 'date' AND regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw > '0001'
            THEN try_cast(raw AS DATE)::VARCHAR
    END AS value
FROM cells
