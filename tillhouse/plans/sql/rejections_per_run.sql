-- needs: collections, successive_runs, staging_outcomes
WITH taken_by_run AS (
    SELECT * FROM staging_outcomes ASOF JOIN successive_runs ON arrived_at < arrivals_end
), totals AS (
    SELECT arrivals_end, collection,
        [count(errors), count(*) FILTER (errors = ''), count(*) FILTER (errors <> ''),
            count(*) FILTER (errors = '' AND NOT taken)] AS counts
    FROM (FROM successive_runs, collections) LEFT JOIN taken_by_run USING (arrivals_end, collection)
    GROUP BY arrivals_end, collection
)
SELECT arrivals_end AS run_time, collection, unnest(['total', 'valid', 'invalid', 'overflow']) AS measure,
    unnest(counts) AS documents
FROM totals
UNION ALL
SELECT arrivals_end, collection, 'failed:' || field, count(*)
FROM (SELECT *, unnest(string_split(errors, ',')) AS field FROM taken_by_run WHERE errors <> '')
GROUP BY ALL
