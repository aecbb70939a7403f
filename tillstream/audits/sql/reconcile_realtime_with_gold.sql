-- Each day's inserts, and what has become of their orders.
-- uses: fct_orders
WITH inserts AS (
    SELECT *, 1 = row_number() OVER (
               PARTITION BY order_id
               ORDER BY source_event_at, source_lsn NULLS FIRST, kafka_offset, cdc_event_id
           ) AS is_first
    FROM (SELECT DISTINCT * FROM orders_cdc WHERE operation = 'c')
)
SELECT timezone('UTC', source_event_at)::DATE AS event_day, count(*) AS realtime_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(24, 2) AS realtime_revenue,
       count(*) FILTER (NOT is_first) AS extra_inserts,
       count(*) FILTER (is_first AND live.order_id IS NULL) AS deleted_orders,
       count(live.order_id) FILTER (is_first) AS live_orders,
       coalesce(sum(order_amount) FILTER (is_first), 0)::DECIMAL(24, 2) AS live_value,
       (realtime_revenue - live_value)::DECIMAL(25, 2) AS revenue_gap
FROM inserts LEFT JOIN fct_orders live ON live.order_id = inserts.order_id
GROUP BY event_day
