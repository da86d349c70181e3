-- needs: collections, all_documents
SELECT collection, count(doc_seq) AS row_count, count(DISTINCT doc_seq) AS documents,
    count(DISTINCT natural_key) AS distinct_keys,
    count(DISTINCT doc_seq) FILTER (natural_key IS NULL) AS keyless_documents
FROM collections LEFT JOIN all_documents USING (collection)
GROUP BY collection
