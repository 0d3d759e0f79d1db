-- with: merged_orders, order_sums, product_details_upsert
SELECT
    unnest(['orders', 'monthly_sales']) AS table_name,
    strftime(order_date, '%Y-%m') AS period,
    count(*) AS row_count,
    sum(coalesce(try_cast(line_total AS DECIMAL(12, 2)), total_amount)) AS control_total
FROM merged_orders
LEFT JOIN order_sums ON order_id = id
GROUP BY period
UNION ALL
SELECT 'product_details', 'ALL', count(*), coalesce(sum(stock::DECIMAL(20, 2) + rating + weight), 0)
FROM product_details_upsert
