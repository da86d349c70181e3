-- needs: customer_sales
WITH joined AS (
    SELECT *, date_trunc('month', min(date) OVER (PARTITION BY user_id))::DATE AS cohort_month FROM customer_sales
), series AS (
    SELECT cohort_month, cohort_size,
        unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(date) FROM joined))))::INT AS month_number
    FROM (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM joined GROUP BY ALL)
)
SELECT s.cohort_month, month_number, cohort_size, count(DISTINCT user_id) AS buyers,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    (sum(sum(amount)) OVER (PARTITION BY s.cohort_month ORDER BY month_number))::DOUBLE / cohort_size
        AS value_per_customer
FROM series s
LEFT JOIN joined j ON j.cohort_month = s.cohort_month AND datediff('month', j.cohort_month, date) = month_number
GROUP BY s.cohort_month, month_number, cohort_size
