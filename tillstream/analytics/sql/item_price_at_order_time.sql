-- Each current item with its product's last event up to the item's creation.
-- uses: order_items_current
SELECT order_item_id, i.product_id, i.unit_price,
       if(operation = 'd', NULL, p.unit_price) AS list_price,
       if(operation = 'd', NULL, source_event_at) AS priced_at,
       (list_price - i.unit_price)::DECIMAL(13, 2) AS discount
FROM order_items_current i
LEFT JOIN products_cdc p ON p.product_id = i.product_id AND source_event_at <= i.created_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC)
