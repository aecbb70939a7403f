-- Customer events with decoded operations and country names.
SELECT customer_id, first_name, last_name, email,
       CASE upper(regexp_replace(country, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'))
           WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'IN' THEN 'India'
           WHEN 'AU' THEN 'Australia' WHEN 'GB' THEN 'United Kingdom' WHEN 'DE' THEN 'Germany'
           WHEN 'FR' THEN 'France' WHEN 'JP' THEN 'Japan'
       END AS country_name,
       created_at, updated_at,
       cdc_event_id, operation AS cdc_operation,
       coalesce(MAP {'r': 'snapshot', 'c': 'insert', 'u': 'update', 'd': 'delete'}[operation],
                'unknown') AS cdc_operation_name,
       operation = 'd' AS is_deleted, source_snapshot, source_lsn, source_event_at,
       COLUMNS('^kafka_'), ingested_at, processing_latency_ms
FROM customers_cdc
