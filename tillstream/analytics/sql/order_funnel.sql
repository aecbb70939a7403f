-- The stages that each week's current orders have reached.
-- uses: order_events, fct_orders, dim_customers
WITH journeys AS (
    SELECT order_id, list(order_status) AS statuses,
           min(source_event_at) FILTER (order_status = 'DELIVERED' AND cdc_operation = 'u')
               AS delivered_at
    FROM order_events GROUP BY ALL
)
SELECT date_trunc('week', order_date)::DATE AS order_week, country_name, count(*) AS order_count,
       count(*) FILTER (list_contains(statuses, 'PROCESSING')) AS reached_processing,
       count(*) FILTER (list_contains(statuses, 'SHIPPED')) AS reached_shipped,
       count(*) FILTER (list_contains(statuses, 'DELIVERED')) AS reached_delivered,
       count(*) FILTER (list_contains(statuses, 'CANCELLED')) AS reached_cancelled,
       avg(epoch_us(delivered_at) - epoch_us(order_placed_at)) / 3.6e9 AS average_hours_to_delivery
FROM fct_orders JOIN journeys USING (order_id) LEFT JOIN dim_customers USING (customer_id)
GROUP BY ALL
