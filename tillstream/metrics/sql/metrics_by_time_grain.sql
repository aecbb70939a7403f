-- Order metrics at each of the five grains.
-- uses: fct_orders
SELECT grain, date_trunc(grain, order_date)::DATE AS metric_time, count(*) AS order_count,
       count(DISTINCT customer_id) AS distinct_customer_count,
       coalesce(sum(order_amount), 0)::DECIMAL(24, 2) AS gross_order_value,
       count(*) FILTER (is_cancelled) / count(*) AS cancellation_rate,
       count(*) FILTER (is_delivered) / count(*) AS delivery_rate
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM fct_orders)
GROUP BY ALL
