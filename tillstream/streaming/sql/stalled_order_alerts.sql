-- New orders without progress in their first six hours, once those are 30 seconds past.
-- uses: logged_and_new_order_events, timed_events
WITH messages AS (
    SELECT * FROM logged_and_new_order_events WHERE NOT is_logged
), placed AS (
    SELECT order_id, customer_id, total_amount, source_event_at AS placed_at,
           source_event_at + INTERVAL 6 HOUR AS due_at
    FROM messages WHERE operation = 'c'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY source_event_at, kafka_offset, kafka_partition)
)
SELECT * FROM placed
WHERE epoch_ms(due_at) + 30000 < (SELECT max(ts_ms) FROM timed_events)
  AND NOT EXISTS (
      SELECT 1 FROM messages
      WHERE messages.order_id = placed.order_id AND order_status <> 'PLACED'
        AND source_event_at BETWEEN placed_at AND due_at)
