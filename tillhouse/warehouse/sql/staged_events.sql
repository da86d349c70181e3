-- needs: first_events
SELECT * EXCLUDE (doc_seq, arrived_at) FROM first_events
