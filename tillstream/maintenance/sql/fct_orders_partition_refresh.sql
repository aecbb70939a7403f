-- Each order date before and after the messages, and whether a touched order lies on it.
-- uses: newest_order_events, fct_orders
WITH placements AS (
    SELECT fct_orders.order_date, false AS is_after, is_logged
    FROM fct_orders JOIN newest_order_events USING (order_id)
    UNION ALL BY NAME
    SELECT timezone('UTC', order_date)::DATE AS order_date, true AS is_after, is_logged,
           total_amount, order_status
    FROM newest_order_events WHERE operation <> 'd'
)
SELECT order_date, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(total_amount), 0)::DECIMAL(24, 2) AS amount_after,
       count(*) FILTER (order_status = 'DELIVERED') AS delivered_after,
       bool_or(NOT is_logged) AS rewritten
FROM placements
GROUP BY ALL
