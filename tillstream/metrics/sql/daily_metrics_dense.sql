-- Order metrics for every day of the calendar.
-- uses: fct_orders, time_spine_daily
SELECT date_day AS metric_time, count(order_id) AS order_count,
       coalesce(sum(order_amount), 0)::DECIMAL(24, 2) AS gross_order_value,
       avg(order_amount) FILTER (NOT is_cancelled) AS average_non_cancelled_order_value,
       count(*) FILTER (is_cancelled) / nullif(count(order_id), 0) AS cancellation_rate
FROM time_spine_daily LEFT JOIN fct_orders ON order_date = date_day
GROUP BY ALL
