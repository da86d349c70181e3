-- needs: active_days
SELECT date, count(*) AS dau,
    (SELECT count(DISTINCT user_id) FROM active_days w WHERE w.date BETWEEN d.date - 6 AND d.date) AS wau,
    dau / (SELECT count(DISTINCT user_id) FROM active_days w WHERE w.date BETWEEN d.date - 6 AND d.date)
        AS dau_wau_ratio,
    (SELECT count(*) FROM (SELECT min(valid_from) AS since FROM dds_dim_users GROUP BY user_id) WHERE since = d.date)
        AS new_users
FROM active_days d
WHERE date >= DATE '2025-12-01'
GROUP BY date
