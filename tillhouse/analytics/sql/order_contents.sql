-- needs: stored_lines
SELECT DISTINCT * FROM stored_lines
