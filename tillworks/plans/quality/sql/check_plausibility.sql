WITH faults (table_name, rule, checked, ids) AS (
    SELECT 'products', 'no_price', count(*), list(id) FILTER (price <= 0) FROM shop_products
    UNION ALL
    SELECT 'products', 'placeholder_price', count(*), list(id) FILTER (price = 99999999.99)
    FROM shop_products
    UNION ALL
    SELECT 'product_details', 'negative_stock', count(*), list(product_id) FILTER (stock < 0)
    FROM shop_product_details
    UNION ALL
    SELECT
        'product_details',
        'rating_off_scale',
        count(*),
        list(product_id) FILTER (rating NOT BETWEEN 0 AND 5)
    FROM shop_product_details
    UNION ALL
    SELECT 'product_details', 'no_weight', count(*), list(product_id) FILTER (weight <= 0)
    FROM shop_product_details
    UNION ALL
    SELECT 'orders', 'negative_total', count(*), list(id) FILTER (total_amount < 0) FROM shop_orders
    UNION ALL
    SELECT 'orders', 'before_signup', count(*), list(placed.id) FILTER (order_date < created_at)
    FROM shop_orders AS placed
    LEFT JOIN shop_users ON shop_users.id = user_id
    UNION ALL
    SELECT 'order_items', 'no_quantity', count(*), list(id) FILTER (quantity = 0)
    FROM shop_order_items
    UNION ALL
    SELECT 'order_items', 'no_price', count(*), list(id) FILTER (unit_price <= 0)
    FROM shop_order_items
)
SELECT table_name, rule, checked, coalesce(len(ids), 0) AS violations, list_min(ids) AS first_id
FROM faults
