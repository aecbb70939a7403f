-- The events from 2024-02-05 on, and each id's last earlier event unless it is a delete.
-- uses: logged_events
SELECT DISTINCT log_name, cdc_event_id, record_id, operation, source_event_at,
       source_event_at < '2024-02-05 00:00:00+00' AS is_baseline
FROM logged_events
QUALIFY NOT is_baseline OR operation <> 'd' AND 1 = row_number() OVER (
    PARTITION BY log_name, record_id, is_baseline
    ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC)
