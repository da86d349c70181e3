-- needs: orders_with_line_totals
SELECT order_id, total_amount, line_count, lines_total, (total_amount - lines_total)::DECIMAL(20, 2) AS difference
FROM orders_with_line_totals
WHERE abs(difference) > 0.01
