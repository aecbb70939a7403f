-- The current items that a rebuild over log and messages gives.
-- uses: item_changes
SELECT order_item_id, order_id, product_id, quantity, unit_price, line_amount, created_at,
       updated_at, cdc_event_id AS latest_cdc_event_id, source_event_at AS last_changed_at
FROM (
    SELECT *, true AS is_logged FROM order_items_cdc
    UNION ALL BY NAME
    SELECT *, false AS is_logged FROM item_changes
)
QUALIFY operation <> 'd' AND 1 = row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC,
             is_logged DESC)
