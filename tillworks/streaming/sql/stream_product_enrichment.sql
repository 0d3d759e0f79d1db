-- with: catalog_readings
SELECT product_id, stock, rating, weight, page_id FROM catalog_readings WHERE recency = 1
