-- needs: active_user_snapshots
SELECT * FROM active_user_snapshots WHERE run_date = DATE '2025-12-31' OR date < DATE '2025-12-01'
