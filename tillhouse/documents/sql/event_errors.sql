-- needs: checked_events
SELECT doc_seq, event_id, errors = '' AS is_valid, errors FROM checked_events
