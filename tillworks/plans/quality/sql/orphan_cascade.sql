-- with: broken_links, stored_counts
WITH codes AS (SELECT strip_accents(lower(code)) FROM shop_countries),
kept_users AS (SELECT id FROM shop_users WHERE strip_accents(lower(country_code)) IN (FROM codes)),
kept_products AS (
    SELECT id FROM shop_products WHERE category_id IN (SELECT id FROM shop_categories)
),
kept_orders AS (SELECT id FROM shop_orders WHERE user_id IN (FROM kept_users)),
kept (table_name, rows_after) AS (
    SELECT 'countries', count(*) FROM shop_countries
    UNION ALL SELECT 'categories', count(*) FROM shop_categories
    UNION ALL SELECT 'users', count(*) FROM kept_users
    UNION ALL SELECT 'products', count(*) FROM kept_products
    UNION ALL SELECT 'orders', count(*) FROM kept_orders
    UNION ALL
    SELECT 'product_details', count(*) FROM shop_product_details
    WHERE product_id IN (FROM kept_products)
    UNION ALL
    SELECT 'order_items', count(*) FROM shop_order_items
    WHERE order_id IN (FROM kept_orders) AND product_id IN (FROM kept_products)
    UNION ALL
    SELECT 'shipping_regions', count(*) FROM shop_shipping_regions
    WHERE strip_accents(lower(country_code)) IN (FROM codes)
)
SELECT
    table_name,
    row_count AS rows_before,
    count(DISTINCT child_key) AS orphans,
    row_count - rows_after - count(DISTINCT child_key) AS cascaded,
    rows_after
FROM stored_counts
JOIN kept USING (table_name)
LEFT JOIN broken_links ON child_table = table_name
GROUP BY table_name, row_count, rows_after
