-- The status history over the log and the messages that it doesn't hold yet.
-- uses: logged_and_new_order_events
WITH events AS (
    SELECT * FROM logged_and_new_order_events
    QUALIFY is_logged = bool_or(is_logged) OVER (PARTITION BY order_id, cdc_event_id)
), changes AS (
    SELECT * FROM events
    WINDOW earlier AS (
        PARTITION BY order_id
        ORDER BY source_event_at, source_lsn NULLS FIRST, kafka_offset, cdc_event_id)
    QUALIFY lag(order_status) OVER earlier IS NULL OR lag(order_status) OVER earlier <> order_status
)
SELECT order_id, row_number() OVER kept AS transition_sequence,
       lag(order_status) OVER kept AS previous_status, order_status,
       source_event_at AS status_started_at,
       date_sub('second', lag(source_event_at) OVER kept, source_event_at)
           AS seconds_in_previous_status,
       CASE WHEN previous_status IS NULL THEN 'initial_state' WHEN operation = 'd' THEN 'deletion'
            ELSE 'status_change' END AS transition_type
FROM changes
WINDOW kept AS (
    PARTITION BY order_id
    ORDER BY source_event_at, source_lsn NULLS FIRST, kafka_offset, cdc_event_id)
