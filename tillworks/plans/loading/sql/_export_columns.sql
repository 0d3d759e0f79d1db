-- The columns of the seven exported tables; size is a text's length or a decimal's precision.
SELECT * FROM (
    VALUES
        ('countries', 1, 'code', 'text', 2),
        ('countries', 2, 'name', 'text', 100),
        ('countries', 3, 'region', 'text', 50),
        ('countries', 4, 'population', 'unsigned', NULL),
        ('categories', 1, 'id', 'bigint', NULL),
        ('categories', 2, 'slug', 'text', 50),
        ('categories', 3, 'name', 'text', 100),
        ('users', 1, 'id', 'bigint', NULL),
        ('users', 2, 'name', 'text', 150),
        ('users', 3, 'email', 'text', 255),
        ('users', 4, 'country_code', 'text', 2),
        ('users', 5, 'created_at', 'date', NULL),
        ('products', 1, 'id', 'bigint', NULL),
        ('products', 2, 'name', 'text', 255),
        ('products', 3, 'price', 'decimal', 10),
        ('products', 4, 'category_id', 'bigint', NULL),
        ('orders', 1, 'id', 'bigint', NULL),
        ('orders', 2, 'user_id', 'bigint', NULL),
        ('orders', 3, 'order_date', 'date', NULL),
        ('orders', 4, 'total_amount', 'decimal', 12),
        ('order_items', 1, 'id', 'bigint', NULL),
        ('order_items', 2, 'order_id', 'bigint', NULL),
        ('order_items', 3, 'product_id', 'bigint', NULL),
        ('order_items', 4, 'quantity', 'int', NULL),
        ('order_items', 5, 'unit_price', 'decimal', 10),
        ('shipping_regions', 1, 'country_code', 'text', 2),
        ('shipping_regions', 2, 'region', 'text', 50),
        ('shipping_regions', 3, 'shipping_zone', 'text', 10),
        ('shipping_regions', 4, 'estimated_days', 'int', NULL)
) AS declared (table_name, place, column_name, kind, size)
