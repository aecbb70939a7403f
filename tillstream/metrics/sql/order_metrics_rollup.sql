-- The thirteen order metrics per country and overall.
-- uses: fct_orders, dim_customers
SELECT grouping(country_name) = 1 AS is_overall, country_name,
       count(*) AS order_count, count(DISTINCT customer_id) AS distinct_customer_count,
       coalesce(sum(order_amount), 0)::DECIMAL(24, 2) AS gross_order_value,
       coalesce(sum(order_amount) FILTER (NOT is_cancelled), 0)::DECIMAL(24, 2)
           AS non_cancelled_order_value,
       avg(order_amount) FILTER (NOT is_cancelled) AS average_non_cancelled_order_value,
       count(*) FILTER (order_status = 'PROCESSING') AS processing_order_count,
       coalesce(sum(order_amount) FILTER (order_status = 'PROCESSING'), 0)::DECIMAL(24, 2)
           AS processing_order_value,
       count(*) FILTER (order_status = 'SHIPPED') AS shipped_order_count,
       coalesce(sum(order_amount) FILTER (order_status = 'SHIPPED'), 0)::DECIMAL(24, 2)
           AS shipped_order_value,
       count(*) FILTER (is_delivered) AS delivered_order_count,
       count(*) FILTER (is_cancelled) AS cancelled_order_count,
       cancelled_order_count / nullif(order_count, 0) AS cancellation_rate,
       delivered_order_count / nullif(order_count, 0) AS delivery_rate
FROM fct_orders LEFT JOIN dim_customers USING (customer_id)
GROUP BY ROLLUP (country_name)
