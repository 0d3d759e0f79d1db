-- with: sales_volume, top_priced_products, first_order_dates, average_ticket, best_sellers
-- with: inactive_users, reconcile_orders, sales_by_rating_band, top_spenders, stockout_risk
WITH totals (report, row_count, total) AS (
    SELECT 'sales_volume', count(*), sum(monto_total_recaudado) FROM sales_volume
    UNION ALL SELECT 'top_priced_products', count(*), sum(price) FROM top_priced_products
    UNION ALL
    SELECT 'first_order_dates', count(*), sum(primer_pedido - DATE '1970-01-01')::BIGINT
    FROM first_order_dates
    UNION ALL SELECT 'average_ticket', count(*), sum(ticket_promedio_2024) FROM average_ticket
    UNION ALL SELECT 'best_sellers', count(*), sum(unidades_vendidas)::BIGINT FROM best_sellers
    UNION ALL SELECT 'inactive_users', count(*), sum(length(email))::BIGINT FROM inactive_users
    UNION ALL SELECT 'reconcile_orders', count(*), sum(total_calculado) FROM reconcile_orders
    UNION ALL SELECT 'sales_by_rating_band', count(*), sum(revenue_total) FROM sales_by_rating_band
    UNION ALL SELECT 'top_spenders', count(*), sum(total_gastado) FROM top_spenders
    UNION ALL SELECT 'stockout_risk', count(*), sum(unidades_vendidas)::BIGINT FROM stockout_risk
)
SELECT report, row_count, coalesce(total, 0) AS control_total FROM totals
