-- Each order's last event over log and messages. On a full tie the logged one wins.
-- uses: logged_and_new_order_events
SELECT * FROM logged_and_new_order_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC,
             is_logged DESC)
