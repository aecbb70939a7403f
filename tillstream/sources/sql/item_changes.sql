-- Readable order-item messages as log rows, without their landing time.
-- uses: readable_changes
SELECT cdc_event_id, operation, record_id AS order_item_id,
       (after ->> 'order_id')::BIGINT AS order_id, (after ->> 'product_id')::BIGINT AS product_id,
       (after ->> 'quantity')::INTEGER AS quantity,
       (after ->> 'unit_price')::DECIMAL(12, 2) AS unit_price,
       try_cast(quantity * unit_price::DECIMAL(24, 2) AS DECIMAL(14, 2)) AS line_amount,
       (after ->> 'created_at')::TIMESTAMPTZ AS created_at,
       (after ->> 'updated_at')::TIMESTAMPTZ AS updated_at,
       * EXCLUDE (cdc_event_id, operation, record_id, after)
FROM readable_changes WHERE kafka_topic = 'retail.public.order_items'
