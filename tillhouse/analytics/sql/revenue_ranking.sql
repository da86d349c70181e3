-- needs: ranked_products
SELECT product_id, category, total_quantity_sold, r.total_revenue::DOUBLE AS total_revenue, rank,
    row_number() OVER (PARTITION BY category ORDER BY rank) AS category_rank,
    (sum(r.total_revenue) OVER (ORDER BY rank))::DOUBLE / nullif(sum(r.total_revenue) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM ranked_products r
