-- needs: unloaded_events
SELECT * EXCLUDE (missing_date, missing_user) FROM unloaded_events WHERE NOT (missing_date OR missing_user)
