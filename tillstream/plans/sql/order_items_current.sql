-- Each item's last event, unless it is a delete.
-- uses: stg_order_items_cdc
SELECT order_item_id, order_id, product_id, quantity, unit_price, line_amount,
       created_at, updated_at,
       cdc_event_id AS latest_cdc_event_id, cdc_operation AS latest_cdc_operation_code,
       cdc_operation_name AS latest_cdc_operation_name, source_lsn AS latest_source_lsn,
       source_event_at AS last_changed_at, ingested_at
FROM stg_order_items_cdc
QUALIFY NOT is_deleted AND 1 = row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC)
