SELECT 'countries' AS table_name, count(*) AS row_count FROM shop_countries
UNION ALL SELECT 'categories', count(*) FROM shop_categories
UNION ALL SELECT 'users', count(*) FROM shop_users
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'product_details', count(*) FROM shop_product_details
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM shop_order_items
UNION ALL SELECT 'shipping_regions', count(*) FROM shop_shipping_regions
