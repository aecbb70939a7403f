-- Each log and day with and without its repeated rows.
-- uses: logged_events
SELECT log_name, timezone('UTC', source_event_at)::DATE AS event_day, count(*) AS rows_before,
       count(DISTINCT cdc_event_id) AS rows_after,
       count(DISTINCT cdc_event_id) FILTER (operation = 'd') AS delete_events,
       min(record_id) AS min_id, max(record_id) AS max_id
FROM logged_events
GROUP BY ALL
