-- The heartbeats whose value is an object with an integer time in the years 1 through 9999.
WITH readable AS MATERIALIZED (
    SELECT * FROM heartbeat_messages
    WHERE json_type(if(json_valid(message_value), message_value, NULL), '$.ts_ms') LIKE '%BIGINT'
)
SELECT (message_value ->> 'ts_ms')::BIGINT AS ts_ms, kafka_timestamp FROM readable
WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999
