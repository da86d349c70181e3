SELECT order_id,
    list({'product_id': product_id, 'quantity': quantity, 'price': price::DOUBLE, 'total': (price * quantity)::DOUBLE}
        ORDER BY sale_sk) AS items,
    sum(price * quantity)::DOUBLE AS total_amount
FROM dds_fact_sales JOIN dds_dim_products USING (product_sk)
GROUP BY order_id
