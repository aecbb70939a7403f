-- Order messages whose window ended at or before the watermark of their arrival slot.
-- uses: timed_events
SELECT cdc_event_id, order_id, operation, source_event_at,
       make_timestamptz(end_ms * 1000) AS window_end,
       make_timestamptz(1000 * (max(ts_ms) OVER earlier_slots - 30000)) AS watermark_at,
       if(operation = 'c', total_amount, 0)::DECIMAL(14, 2) AS missed_revenue
FROM timed_events
WINDOW earlier_slots AS (
    ORDER BY epoch_us(kafka_timestamp) // 15000000
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY cdc_event_id IS NOT NULL AND window_end <= watermark_at
