-- What sixty days of retention leave of each log on 2024-04-05.
-- uses: logged_events
WITH events AS (
    SELECT log_name, timezone('UTC', source_event_at)::DATE AS day, day >= '2024-02-05' AS kept,
           operation <> 'd' AND 1 = row_number() OVER (
               PARTITION BY log_name, record_id
               ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC
           ) AS live_before,
           kept AND operation <> 'd' AND 1 = row_number() OVER (
               PARTITION BY log_name, record_id, kept
               ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC
           ) AS live_after
    FROM logged_events
)
SELECT log_name, count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_expired,
       count(DISTINCT day) FILTER (NOT kept) AS days_expired,
       min(day) FILTER (kept) AS oldest_kept_day,
       count(*) FILTER (live_before) AS live_ids_before,
       count(*) FILTER (live_after) AS live_ids_after,
       live_ids_before - live_ids_after AS live_ids_lost
FROM unnest(['customers_cdc', 'products_cdc', 'orders_cdc', 'order_items_cdc']) logs(log_name)
LEFT JOIN events USING (log_name)
GROUP BY log_name
