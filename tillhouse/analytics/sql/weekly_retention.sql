-- needs: active_days
WITH weeks AS (
    SELECT user_id, date_trunc('week', date)::DATE AS monday, min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM active_days
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_number, cohort_size,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
