-- with: order_sums
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS order_count,
    count(*) FILTER (line_total IS NULL) AS without_lines,
    count(*) FILTER (total_amount = line_total) AS matching,
    count(*) FILTER (total_amount <> line_total) AS mismatching,
    coalesce(sum(total_amount - line_total), 0) AS net_gap,
    coalesce(sum(abs(total_amount - line_total)), 0) AS absolute_gap,
    coalesce(sum(total_amount) FILTER (line_total IS NULL), 0) AS amount_without_lines
FROM shop_orders
LEFT JOIN order_sums ON order_id = id
GROUP BY ALL
