-- needs: collections, staging_outcomes
WITH rejected AS (
    SELECT collection, bool_or(taken) AS ever_taken, arg_max(taken, doc_seq) AS ends_taken
    FROM staging_outcomes
    WHERE natural_key IS NOT NULL
    GROUP BY collection, natural_key
    HAVING NOT bool_and(taken)
)
SELECT collection, count(ever_taken) AS rejected_keys, count(*) FILTER (ends_taken) AS repaired,
    count(*) FILTER (ever_taken AND NOT ends_taken) AS stale, count(*) FILTER (NOT ever_taken) AS lost
FROM collections LEFT JOIN rejected USING (collection)
GROUP BY collection
