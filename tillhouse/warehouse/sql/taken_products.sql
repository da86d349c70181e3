-- needs: checked_products
SELECT * REPLACE (
    TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS price, TRY_CAST(rating::VARCHAR AS DECIMAL(3, 1)) AS rating
)
FROM checked_products
WHERE errors = ''
