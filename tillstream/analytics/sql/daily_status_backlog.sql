-- Every order's state at the end of every day, summed by status.
-- uses: order_events
WITH events AS (
    SELECT *, timezone('UTC', source_event_at)::DATE AS day FROM order_events
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of_day
    FROM events
), states AS (
    SELECT as_of_day, order_status, total_amount
    FROM days JOIN events ON day <= as_of_day
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY as_of_day, order_id
        ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC)
)
SELECT as_of_day, order_status, count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(24, 2) AS order_value
FROM states
GROUP BY ALL
