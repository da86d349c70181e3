-- needs: taken_orders
SELECT order_id, arg_min(user_id, doc_seq) AS user_id, arg_max(total_amount, doc_seq) AS total_amount,
    arg_max(status, doc_seq) AS status, arg_max(payment_method, doc_seq) AS payment_method,
    arg_min(created_at, doc_seq) AS created_at
FROM taken_orders
GROUP BY order_id
