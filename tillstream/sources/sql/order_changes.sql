-- Readable order messages as log rows, without their landing time.
-- uses: readable_changes
SELECT cdc_event_id, operation, record_id AS order_id,
       (after ->> 'customer_id')::BIGINT AS customer_id,
       (after ->> 'order_date')::TIMESTAMPTZ AS order_date, after ->> 'status' AS status,
       (after ->> 'total_amount')::DECIMAL(14, 2) AS total_amount,
       (after ->> 'created_at')::TIMESTAMPTZ AS created_at,
       (after ->> 'updated_at')::TIMESTAMPTZ AS updated_at,
       * EXCLUDE (cdc_event_id, operation, record_id, after)
FROM readable_changes WHERE kafka_topic = 'retail.public.orders'
