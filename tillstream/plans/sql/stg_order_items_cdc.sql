-- Order-item events with decoded operations.
SELECT order_item_id, order_id, product_id, quantity, unit_price, line_amount,
       created_at, updated_at,
       cdc_event_id, operation AS cdc_operation,
       coalesce(MAP {'r': 'snapshot', 'c': 'insert', 'u': 'update', 'd': 'delete'}[operation],
                'unknown') AS cdc_operation_name,
       operation = 'd' AS is_deleted, source_snapshot, source_lsn, source_event_at,
       COLUMNS('^kafka_'), ingested_at, processing_latency_ms
FROM order_items_cdc
