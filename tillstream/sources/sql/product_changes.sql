-- Readable product messages as log rows, without their landing time.
-- uses: readable_changes
SELECT cdc_event_id, operation, record_id AS product_id,
       after ->> 'product_name' AS product_name, after ->> 'category' AS category,
       (after ->> 'unit_price')::DECIMAL(12, 2) AS unit_price,
       (after ->> 'created_at')::TIMESTAMPTZ AS created_at,
       (after ->> 'updated_at')::TIMESTAMPTZ AS updated_at,
       * EXCLUDE (cdc_event_id, operation, record_id, after)
FROM readable_changes WHERE kafka_topic = 'retail.public.products'
