-- needs: events_seen
SELECT run_date, date, count(DISTINCT user_sk) AS dau, 0::BIGINT AS wau, 0::DOUBLE AS dau_wau_ratio,
    (SELECT count(*) FROM dds_dim_users WHERE is_current AND valid_from = date) AS new_users
FROM events_seen
WHERE date >= run_date - 30
GROUP BY run_date, date
