-- The current orders that a rebuild over log and messages gives.
-- uses: newest_order_events
SELECT order_id, customer_id, order_date, order_status AS status, total_amount, created_at,
       updated_at, cdc_event_id AS latest_cdc_event_id, operation AS latest_cdc_operation_code,
       source_lsn AS latest_source_lsn, source_event_at AS last_changed_at
FROM newest_order_events WHERE operation <> 'd'
