-- needs: staged_events
WITH marked AS (
    SELECT *, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp"))
        > epoch_us(INTERVAL 30 MINUTE) AS opens
    FROM staged_events
)
SELECT user_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit FROM marked)
GROUP BY user_id, visit
