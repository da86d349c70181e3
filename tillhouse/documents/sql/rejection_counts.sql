-- needs: collections, document_errors
SELECT collection, unnest(['total', 'valid', 'invalid']) AS measure, unnest(counts) AS documents
FROM (
    SELECT collection, [count(errors), count(*) FILTER (errors = ''), count(*) FILTER (errors <> '')] AS counts
    FROM collections LEFT JOIN document_errors USING (collection)
    GROUP BY collection
)
UNION ALL
SELECT collection, 'failed:' || field, count(*)
FROM (SELECT collection, unnest(string_split(errors, ',')) AS field FROM document_errors WHERE errors <> '')
GROUP BY ALL
