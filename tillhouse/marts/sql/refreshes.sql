-- The two refreshes that the mart queries make, and the load time up to which each sees facts.
SELECT * FROM (
    VALUES (DATE '2025-12-10', TIMESTAMPTZ '2025-12-11 00:00:00+00'), (DATE '2025-12-31', TIMESTAMPTZ 'infinity')
) AS t (run_date, facts_end)
