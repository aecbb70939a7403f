-- The default request: weekly sales by country, over orders of known status.
-- uses: orders_with_line_totals
SELECT date_trunc('week', order_date)::DATE AS metric_time__week,
       country_name AS customer__country_name, count(*) AS order_count,
       coalesce(sum(order_amount) FILTER (NOT is_cancelled), 0)::DECIMAL(24, 2)
           AS non_cancelled_order_value,
       avg(is_cancelled::INTEGER) AS cancellation_rate,
       coalesce(sum(units) FILTER (NOT is_cancelled), 0)::BIGINT AS non_cancelled_units
FROM orders_with_line_totals
WHERE order_status IS NOT NULL
GROUP BY ALL
