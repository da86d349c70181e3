-- needs: staged_events
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, device,
    count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS active_users
FROM staged_events
GROUP BY ALL
