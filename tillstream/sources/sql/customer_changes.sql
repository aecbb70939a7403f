-- Readable customer messages as log rows, without their landing time.
-- uses: readable_changes
SELECT cdc_event_id, operation, record_id AS customer_id,
       after ->> 'first_name' AS first_name, after ->> 'last_name' AS last_name,
       after ->> 'email' AS email, after ->> 'country' AS country,
       (after ->> 'created_at')::TIMESTAMPTZ AS created_at,
       (after ->> 'updated_at')::TIMESTAMPTZ AS updated_at,
       * EXCLUDE (cdc_event_id, operation, record_id, after)
FROM readable_changes WHERE kafka_topic = 'retail.public.customers'
