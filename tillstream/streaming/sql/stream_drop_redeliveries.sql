-- Each distinct change. Of copies that arrive together, the least event id is passed on.
-- uses: readable_changes
SELECT kafka_topic, record_id, operation, source_event_at, source_lsn,
       min(cdc_event_id) AS cdc_event_id
FROM readable_changes
GROUP BY ALL
