-- Each partition's messages before and after the greatest offset in its log.
-- uses: logged_events, classified_messages
WITH saved AS (
    SELECT log_name[:-5] AS source_table, kafka_partition, max(kafka_offset) AS saved_offset,
           count(*) AS saved_rows
    FROM logged_events GROUP BY log_name, kafka_partition
), messages AS (
    SELECT *, kafka_offset > saved_offset OR saved_offset IS NULL AS is_new
    FROM saved FULL JOIN classified_messages USING (source_table, kafka_partition)
)
SELECT source_table, kafka_partition, saved_offset,
       count(*) FILTER (NOT is_new) AS skipped_messages,
       count(*) FILTER (is_new AND reason IS NULL) AS appended_rows,
       count(*) FILTER (is_new AND reason IS NOT NULL) AS rejected_messages,
       coalesce(saved_rows, 0) + appended_rows AS final_rows,
       coalesce(max(kafka_offset) FILTER (is_new AND reason IS NULL), saved_offset) AS final_offset
FROM messages
GROUP BY source_table, kafka_partition, saved_offset, saved_rows
