-- uses: classified_messages
SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, message_key, message_value,
       reason
FROM classified_messages WHERE reason IS NOT NULL
