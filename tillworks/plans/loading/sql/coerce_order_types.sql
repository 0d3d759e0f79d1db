-- with: export_values
SELECT
    file_id,
    line_no,
    (any_value(value) FILTER (place = 1))::BIGINT AS id,
    (any_value(value) FILTER (place = 2))::BIGINT AS user_id,
    (any_value(value) FILTER (place = 3))::DATE AS order_date,
    (any_value(value) FILTER (place = 4))::DECIMAL(12, 2) AS total_amount,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (value IS NULL), '') AS bad_columns
FROM export_values
WHERE table_name = 'orders'
GROUP BY file_id, line_no
