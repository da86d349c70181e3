-- needs: all_documents
-- Looks at the first two polls from a document's arrival on.
SELECT collection, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS documents,
    count(*) FILTER (own IS NULL OR own < first_poll - 300000000) AS missed,
    count(*) FILTER (own >= first_poll - 300000000 AND own < first_poll) AS taken_once,
    count(*) FILTER (own >= first_poll) AS taken_again
FROM (
    SELECT DISTINCT *, epoch_us(doc_time) AS own,
        (epoch_us(arrived_at) + 299999999) // 300000000 * 300000000 AS first_poll
    FROM all_documents
)
GROUP BY ALL
