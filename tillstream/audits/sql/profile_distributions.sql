-- Orders by status and by number of lines, and items by quantity.
-- uses: orders_current, order_items_current
WITH observations(profile_name, bucket_value) AS (
    SELECT 'order_status', status FROM orders_current
    UNION ALL
    SELECT 'lines_per_order', count(order_item_id)::VARCHAR
    FROM orders_current LEFT JOIN order_items_current USING (order_id) GROUP BY order_id
    UNION ALL
    SELECT 'quantity', quantity::VARCHAR FROM order_items_current
)
SELECT profile_name, bucket_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY profile_name) AS share
FROM observations
GROUP BY profile_name, bucket_value
