WITH considered AS (
    SELECT * FROM shop_products JOIN shop_product_details ON product_id = id WHERE rating >= 4
)
SELECT scarce.product_id, scarce.price, offer.id AS substitute_id, offer.price AS substitute_price
FROM considered AS scarce
LEFT JOIN considered AS offer ON offer.category_id = scarce.category_id AND offer.stock >= 30
WHERE scarce.stock < 30
QUALIFY row_number() OVER (
    PARTITION BY scarce.id ORDER BY abs(offer.price - scarce.price), offer.price, offer.id
) = 1
