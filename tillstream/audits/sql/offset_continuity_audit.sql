-- Lost and repeated offsets per topic partition.
-- uses: logged_events
SELECT log_name, kafka_topic, kafka_partition, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, count(*) AS row_count,
       count(*) - count(DISTINCT kafka_offset) AS repeated_rows,
       sum(skipped)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gap_count,
       max(skipped) AS longest_gap, max(ingested_at) AS last_ingested_at
FROM (
    SELECT *, greatest(0, kafka_offset - 1 - lag(kafka_offset) OVER (
        PARTITION BY log_name, kafka_topic, kafka_partition ORDER BY kafka_offset)) AS skipped
    FROM logged_events
)
GROUP BY ALL
