-- needs: daily_sales_snapshots
SELECT * EXCLUDE (run_date), run_date AS refreshed_on
FROM daily_sales_snapshots
WHERE run_date = DATE '2025-12-31' OR sale_date < DATE '2025-12-01'
