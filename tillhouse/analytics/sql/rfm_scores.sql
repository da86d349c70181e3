-- needs: customer_sales
SELECT user_id, (DATE '2025-12-31' - max(date))::INT AS recency_days, count(DISTINCT order_id) AS frequency,
    sum(amount)::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY max(date)) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY count(DISTINCT order_id)) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(amount)) - 1) // count(*) OVER ())::INT AS m_score
FROM customer_sales
GROUP BY user_id
