-- The readable messages with the log's metadata columns; `after` is still JSON.
-- uses: classified_messages
WITH readable AS MATERIALIZED (SELECT * FROM classified_messages WHERE reason IS NULL)
SELECT record_id, body -> 'after' AS after,
       kafka_topic || ':' || kafka_partition || ':' || kafka_offset AS cdc_event_id,
       body ->> 'op' AS operation,
       body ->> '$.source.version' AS source_version,
       body ->> '$.source.connector' AS source_connector,
       body ->> '$.source.name' AS source_name,
       (body ->> '$.source.ts_ms')::BIGINT AS source_ts_ms,
       (body ->> '$.source.ts_us')::BIGINT AS source_ts_us,
       (body ->> '$.source.ts_ns')::BIGINT AS source_ts_ns,
       body ->> '$.source.snapshot' AS source_snapshot,
       body ->> '$.source.db' AS source_database,
       body ->> '$.source.sequence' AS source_sequence,
       body ->> '$.source.schema' AS source_schema,
       body ->> '$.source.table' AS source_table,
       (body ->> '$.source.txId')::BIGINT AS source_transaction_id,
       (body ->> '$.source.lsn')::BIGINT AS source_lsn,
       (body ->> '$.source.xmin')::BIGINT AS source_xmin,
       body ->> '$.source.origin' AS source_origin,
       (body ->> '$.source.origin_lsn')::BIGINT AS source_origin_lsn,
       body ->> '$.transaction.id' AS transaction_id,
       (body ->> '$.transaction.total_order')::BIGINT AS transaction_total_order,
       (body ->> '$.transaction.data_collection_order')::BIGINT
           AS transaction_data_collection_order,
       (body ->> 'ts_ms')::BIGINT AS debezium_ts_ms,
       (body ->> 'ts_us')::BIGINT AS debezium_ts_us,
       (body ->> 'ts_ns')::BIGINT AS debezium_ts_ns,
       make_timestamptz(source_ts_ms * 1000) AS source_event_at,
       make_timestamptz(debezium_ts_ms * 1000) AS debezium_processed_at,
       kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
       debezium_ts_ms - source_ts_ms AS processing_latency_ms
FROM readable
