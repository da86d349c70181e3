-- needs: staged_events, staged_users, extended_calendar
SELECT * EXCLUDE ("timestamp"), ("timestamp" AT TIME ZONE 'UTC')::DATE AS event_date,
    event_date NOT IN (SELECT date FROM extended_calendar) AS missing_date,
    user_id NOT IN (SELECT user_id FROM staged_users) AS missing_user
FROM staged_events ANTI JOIN dds_fact_events USING (event_id)
