-- The calendar after the load, without the keys, whose values are free.
SELECT date, year(date) AS year, quarter(date) AS quarter, month(date) AS month,
    rpad(monthname(date), 9, ' ') AS month_name, day(date) AS day, dayofweek(date) AS day_of_week,
    rpad(dayname(date), 9, ' ') AS day_name, week(date) AS week_of_year, isodow(date) >= 6 AS is_weekend,
    date NOT IN (SELECT date FROM dds_dim_date) AS is_new
FROM (
    SELECT date FROM dds_dim_date
    UNION SELECT unnest(generate_series(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY))::DATE
)
