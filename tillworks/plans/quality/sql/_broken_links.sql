-- Every foreign key value that names no row of its parent table.
WITH links (child_table, child_column, child_key, parent_table, missing_value) AS (
    SELECT 'users', 'country_code', id::VARCHAR, 'countries', country_code FROM shop_users
    UNION ALL
    SELECT 'shipping_regions', 'country_code', country_code, 'countries', country_code
    FROM shop_shipping_regions
    UNION ALL
    SELECT 'products', 'category_id', id, 'categories', category_id FROM shop_products
    UNION ALL
    SELECT 'product_details', 'product_id', product_id, 'products', product_id
    FROM shop_product_details
    UNION ALL
    SELECT 'orders', 'user_id', id, 'users', user_id FROM shop_orders
    UNION ALL
    SELECT 'order_items', 'order_id', id, 'orders', order_id FROM shop_order_items
    UNION ALL
    SELECT 'order_items', 'product_id', id, 'products', product_id FROM shop_order_items
),
parents (table_name, parent_key) AS (
    SELECT 'countries', strip_accents(lower(code)) FROM shop_countries
    UNION ALL SELECT 'categories', id FROM shop_categories
    UNION ALL SELECT 'users', id FROM shop_users
    UNION ALL SELECT 'products', id FROM shop_products
    UNION ALL SELECT 'orders', id FROM shop_orders
)
SELECT *
FROM links
ANTI JOIN parents ON table_name = parent_table AND parent_key = strip_accents(lower(missing_value))
