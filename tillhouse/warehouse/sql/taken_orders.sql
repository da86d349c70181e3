-- needs: checked_orders
SELECT * REPLACE (TRY_CAST(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount)
FROM checked_orders
WHERE errors = ''
    AND total_amount < 99999999.995::DOUBLE
    AND len(list_filter(items, lambda i: greatest(i.price, i.total) >= 99999999.995::DOUBLE)) = 0
