-- needs: taken_lines
SELECT order_id, product_id, quantity, price, total
FROM taken_lines
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY doc_seq DESC, place DESC) = 1
