-- Five-minute metrics three ways: over the whole backlog, over daily deliveries and over the log.
-- The mean is rounded half up to six and then to two places in integer arithmetic.
-- uses: timed_events
WITH delivered AS (
    SELECT *, max(ts_ms) OVER () - 30000 AS final_ms,
           max(ts_ms) OVER (
               ORDER BY (epoch_ms(kafka_timestamp) - (18 * 60 + 7) * 60000) // 86400000
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS closed_ms
    FROM timed_events
), counted AS (
    SELECT 'backlog' AS input, * FROM delivered WHERE end_ms <= final_ms
    UNION ALL BY NAME
    SELECT 'deliveries' AS input, * FROM delivered
    WHERE end_ms <= final_ms AND (closed_ms IS NULL OR end_ms > closed_ms)
    UNION ALL BY NAME
    SELECT DISTINCT 'log' AS input, cdc_event_id, operation, customer_id, total_amount,
           (epoch_us(source_event_at) // 300000000 + 1) * 300000 AS end_ms
    FROM orders_cdc
), totals AS (
    SELECT input, end_ms, count(*) FILTER (operation = 'c') AS order_count,
           sum(if(operation = 'c', total_amount, 0))::DECIMAL(31, 2) AS gross_revenue,
           nullif(count(total_amount) FILTER (operation = 'c'), 0) AS n,
           (2 * (abs(gross_revenue) * 100)::HUGEINT * 10000 + n) // (2 * n) AS mean_millionths,
           count(DISTINCT customer_id) FILTER (operation = 'c') AS unique_customers,
           make_timestamptz(max(heartbeat_ms) * 1000) AS watermark_advanced_at
    FROM counted GROUP BY input, end_ms
)
SELECT input, make_timestamptz((end_ms - 300000) * 1000) AS window_start,
       make_timestamptz(end_ms * 1000) AS window_end, order_count, gross_revenue,
       (sign(gross_revenue) * ((mean_millionths + 5000) // 10000)::BIGINT * 0.01)::DECIMAL(31, 2)
           AS average_order_value,
       unique_customers, watermark_advanced_at
FROM totals
