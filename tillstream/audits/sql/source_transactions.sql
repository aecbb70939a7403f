-- The distinct changes of each source transaction.
-- uses: logged_events
WITH changes AS (
    SELECT source_transaction_id, log_name, record_id, operation, source_lsn,
           max(source_event_at) AS committed_at, min(ingested_at) AS landed_at
    FROM logged_events
    WHERE operation IN ('c', 'u', 'd') AND source_transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT source_transaction_id, max(committed_at) AS committed_at,
       count(DISTINCT log_name)::INTEGER AS tables_touched,
       count(*) FILTER (operation = 'c') AS insert_count,
       count(*) FILTER (operation = 'u') AS update_count,
       count(*) FILTER (operation = 'd') AS delete_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM changes
GROUP BY ALL
