-- The records on which an export and the logs at its moment disagree.
-- uses: exported_records, logged_events, source_columns
WITH logged AS (
    SELECT exported_at, log_name[:-5] AS source_table, record_id, fields
    FROM (SELECT DISTINCT exported_at FROM snapshot_lines)
    JOIN logged_events ON source_event_at <= exported_at
    QUALIFY operation <> 'd' AND 1 = row_number() OVER (
        PARTITION BY exported_at, log_name, record_id
        ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC)
)
SELECT exported_at, source_table, record_id,
       CASE WHEN logged.fields IS NULL THEN 'only_in_export'
            WHEN exported.fields IS NULL THEN 'only_in_log' ELSE 'different' END AS finding,
       string_agg(column_name, ',' ORDER BY place)
           FILTER (logged.fields IS NOT NULL AND exported.fields IS NOT NULL) AS differing_columns
FROM exported_records exported
FULL JOIN logged USING (exported_at, source_table, record_id)
JOIN source_columns USING (source_table)
WHERE (exported.fields ->> column_name) IS DISTINCT FROM (logged.fields ->> column_name)
GROUP BY ALL
