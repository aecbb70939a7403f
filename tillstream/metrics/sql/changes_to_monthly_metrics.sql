-- Monthly order metrics over log and messages.
-- uses: newest_order_events
SELECT date_trunc('month', timezone('UTC', order_date))::DATE AS order_month,
       count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(24, 2) AS gross_order_value,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled_order_count,
       count(*) FILTER (order_status = 'CANCELLED') / count(*) AS cancellation_rate
FROM newest_order_events WHERE operation <> 'd'
GROUP BY ALL
