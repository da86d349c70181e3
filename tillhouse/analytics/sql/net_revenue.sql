-- needs: staged_orders
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS order_date, payment_method, count(*) AS order_count,
    sum(total_amount)::DOUBLE AS gross_revenue, count(*) - count(kept) AS lost_orders,
    coalesce(sum(kept), 0)::DOUBLE AS net_revenue, sum(kept)::DOUBLE / count(kept) AS avg_net_order_value
FROM (SELECT *, if(status IN ('cancelled', 'refunded'), NULL, total_amount) AS kept FROM staged_orders)
GROUP BY ALL
