SELECT *, concat_ws(',',
    if(category IS NULL, 'category', NULL),
    if(created_at IS NULL, 'created_at', NULL),
    if(length(name) BETWEEN 1 AND 255, NULL, 'name'),
    if(price > 0 AND price <= 100000, NULL, 'price'),
    if(regexp_full_match(product_id, 'PROD_[A-Z0-9]{8}'), NULL, 'product_id'),
    if(rating BETWEEN 0 AND 5, NULL, 'rating'),
    if(stock >= 0, NULL, 'stock')
) AS errors
FROM shop_products
