-- needs: checked_products
SELECT doc_seq, product_id, errors = '' AS is_valid, errors FROM checked_products
