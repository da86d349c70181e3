-- needs: checked_orders
SELECT doc_seq, order_id, errors = '' AS is_valid, errors FROM checked_orders
