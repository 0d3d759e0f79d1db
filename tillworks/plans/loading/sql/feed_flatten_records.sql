-- with: feed_records
SELECT page_id, pos, product_id, stock, rating, weight, valid FROM feed_records
