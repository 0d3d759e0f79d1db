-- The order messages that have all their values.
SELECT DISTINCT *
FROM incoming_orders
WHERE id IS NOT NULL AND user_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
