-- The messages of the four change topics with their JSON `body`, their id and any fault.
-- uses: source_columns
WITH envelope(path, kind) AS (
    SELECT unnest(['after', 'source', 'transaction']), 'object'
    UNION ALL
    SELECT unnest(['op', 'transaction.id', 'source.version', 'source.connector', 'source.name',
                   'source.snapshot', 'source.db', 'source.sequence', 'source.schema',
                   'source.table', 'source.origin']), 'text'
    UNION ALL
    SELECT unnest(['ts_ms', 'source.ts_ms']), 'millis'
    UNION ALL
    SELECT unnest(['ts_us', 'ts_ns', 'transaction.total_order',
                   'transaction.data_collection_order', 'source.ts_us', 'source.ts_ns',
                   'source.txId', 'source.lsn', 'source.xmin', 'source.origin_lsn']), 'bigint'
), fields AS (
    SELECT source_table, 'after.' || column_name AS path, kind FROM source_columns
    UNION ALL
    SELECT unnest(['customers', 'products', 'orders', 'order_items']), path, kind FROM envelope
), parsed AS (
    SELECT m.*, source_table,
           if(json_valid(message_value), message_value, NULL)::JSON AS body,
           try_cast(coalesce(
               body ->> ('$.after.' || column_name),
               if(json_valid(message_key), message_key, NULL)::JSON ->> column_name) AS BIGINT)
               AS record_id
    FROM change_messages m
    JOIN source_columns ON place = 1 AND kafka_topic = 'retail.public.' || source_table
), cells AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, kind,
           json_type(body, '$.' || path) AS found, body ->> ('$.' || path) AS value
    FROM parsed JOIN fields USING (source_table)
), misfits AS (
    SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, true AS has_misfit
    FROM cells
    WHERE found <> 'NULL' AND NOT CASE kind
        WHEN 'object' THEN found = 'OBJECT'
        WHEN 'text' THEN found = 'VARCHAR'
        WHEN 'bigint' THEN found LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'millis' THEN found LIKE '%BIGINT'
            AND try_cast(value AS HUGEINT) BETWEEN -62135596800000 AND 253402300799999
        WHEN 'int' THEN found LIKE '%BIGINT' AND try_cast(value AS INTEGER) IS NOT NULL
        WHEN 'price' THEN try_cast(value AS DECIMAL(12, 2)) IS NOT NULL
        WHEN 'amount' THEN try_cast(value AS DECIMAL(14, 2)) IS NOT NULL
        WHEN 'time' THEN try_cast(value AS TIMESTAMPTZ) IS NOT NULL
    END
)
SELECT parsed.*,
       CASE WHEN coalesce(message_value, '') = '' THEN 'no_value'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN has_misfit THEN 'bad_type'
            WHEN (body ->> 'op') IS NULL OR (body ->> '$.source.ts_ms') IS NULL OR record_id IS NULL
                THEN 'incomplete'
       END AS reason
FROM parsed LEFT JOIN misfits USING (kafka_topic, kafka_partition, kafka_offset)
