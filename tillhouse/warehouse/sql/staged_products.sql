-- needs: taken_products
SELECT product_id, name, category, price, stock, rating,
    first(created_at) OVER (PARTITION BY product_id ORDER BY doc_seq) AS created_at
FROM taken_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY doc_seq DESC) = 1
