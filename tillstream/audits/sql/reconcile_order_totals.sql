-- The orders that disagree with their lines.
-- uses: orders_current, order_items_current
SELECT order_id, total_amount, count(order_item_id) AS line_count,
       coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(34, 2) AS line_total,
       (total_amount - line_total)::DECIMAL(35, 2) AS difference,
       difference IS DISTINCT FROM 0 AS total_mismatch,
       line_count = 0 OR line_count > 6 AS bad_line_count,
       count(product_id) > count(DISTINCT product_id) AS repeated_product
FROM orders_current LEFT JOIN order_items_current USING (order_id)
GROUP BY order_id, total_amount
HAVING total_mismatch OR bad_line_count OR repeated_product
