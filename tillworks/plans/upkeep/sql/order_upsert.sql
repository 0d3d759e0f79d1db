-- with: merged_orders
SELECT
    merged.*,
    CASE
        WHEN stored.id IS NULL THEN 'INSERTED'
        WHEN merged.user_id <> stored.user_id OR merged.order_date <> stored.order_date
            OR merged.total_amount <> stored.total_amount THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS action
FROM merged_orders AS merged
LEFT JOIN shop_orders AS stored ON stored.id = merged.id
