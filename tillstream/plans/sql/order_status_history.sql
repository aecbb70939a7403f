-- The events that change an order's status, each related to the change before it.
-- uses: order_events
WITH changes AS (
    SELECT * FROM order_events
    WINDOW events AS (
        PARTITION BY order_id
        ORDER BY source_event_at, source_lsn NULLS FIRST, kafka_offset, cdc_event_id)
    QUALIFY lag(order_status) OVER events IS NULL OR lag(order_status) OVER events <> order_status
)
SELECT order_id, customer_id, order_date,
       lag(order_status) OVER kept AS previous_status, order_status,
       row_number() OVER kept AS transition_sequence,
       lag(source_event_at) OVER kept AS previous_status_started_at,
       source_event_at AS status_started_at,
       date_sub('second', previous_status_started_at, source_event_at)
           AS seconds_in_previous_status,
       CASE WHEN previous_status IS NULL THEN 'initial_state' WHEN is_deleted THEN 'deletion'
            ELSE 'status_change' END AS transition_type,
       total_amount, created_at, updated_at, md5(changes.cdc_event_id) AS cdc_event_id,
       cdc_operation AS cdc_operation_code, cdc_operation_name, source_lsn, ingested_at,
       processing_latency_ms
FROM changes
WINDOW kept AS (
    PARTITION BY order_id
    ORDER BY source_event_at, source_lsn NULLS FIRST, kafka_offset, changes.cdc_event_id)
