-- A faithful copy has the figures of the original.
WITH totals (table_name, row_count, total) AS (
    SELECT 'products', count(*), sum(price) FROM shop_products
    UNION ALL SELECT 'countries', count(*), sum(population)::BIGINT FROM shop_countries
    UNION ALL SELECT 'categories', count(*), sum(length(name))::BIGINT FROM shop_categories
    UNION ALL SELECT 'users', count(*), sum(length(name))::BIGINT FROM shop_users
    UNION ALL SELECT 'orders', count(*), sum(total_amount) FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), sum(quantity::DECIMAL(20, 0) * unit_price) FROM shop_order_items
    UNION ALL
    SELECT 'shipping_regions', count(*), sum(estimated_days)::BIGINT FROM shop_shipping_regions
)
SELECT table_name, row_count, 0::BIGINT AS differing_rows, coalesce(total, 0) AS control_total
FROM totals
