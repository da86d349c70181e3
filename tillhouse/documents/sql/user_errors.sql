-- needs: checked_users
SELECT doc_seq, user_id, errors = '' AS is_valid, errors FROM checked_users
