WITH marked AS (
    SELECT *, (first_name, last_name, email, phone, country, age, lifetime_value) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY valid_from, user_sk) AS opens
    FROM dds_dim_users
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY valid_from, user_sk) AS run,
        (SELECT count(*) FROM dds_fact_sales f WHERE f.user_sk = m.user_sk) AS sales,
        (SELECT count(*) FROM dds_fact_events f WHERE f.user_sk = m.user_sk) AS events
    FROM marked m
)
SELECT first(user_sk ORDER BY valid_from, user_sk) AS user_sk, user_id, min(valid_from) AS valid_from,
    last(valid_to ORDER BY valid_from, user_sk) AS valid_to,
    last(is_current ORDER BY valid_from, user_sk) AS is_current,
    count(*) AS versions, sum(sales)::BIGINT AS sales_facts, sum(events)::BIGINT AS event_facts
FROM numbered
GROUP BY user_id, run
