-- needs: all_documents
SELECT collection, doc_seq, natural_key, doc_time
FROM all_documents
WHERE doc_time >= TIMESTAMPTZ '2026-01-25 11:55:00+00'
