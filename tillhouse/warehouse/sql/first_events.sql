-- needs: checked_events
SELECT * EXCLUDE (errors)
FROM checked_events
WHERE errors = ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY doc_seq) = 1
