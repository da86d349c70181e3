-- needs: taken_products
WITH changes AS (
    FROM (SELECT DISTINCT product_id, doc_seq, price, arrived_at FROM taken_products)
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY doc_seq)
)
SELECT product_id, (row_number() OVER history)::INT AS version, price, lag(price) OVER history AS previous_price,
    arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY doc_seq)
