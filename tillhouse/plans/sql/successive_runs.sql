-- Three loads, each with the time up to which staging then covers the arrivals.
SELECT run_date, run_date::TIMESTAMP AT TIME ZONE 'UTC' AS arrivals_end
FROM (SELECT unnest([DATE '2026-01-10', DATE '2026-01-18', DATE '2026-01-26']) AS run_date)
