-- What the newest export does to each of its customers, products and items.
-- uses: exported_records, logged_events, source_columns
WITH logged AS (
    SELECT log_name[:-5] AS source_table, record_id, fields, operation, source_event_at
    FROM logged_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY log_name, record_id
        ORDER BY source_event_at DESC, source_lsn DESC, kafka_offset DESC, cdc_event_id DESC)
), compared AS (
    SELECT source_table, record_id, operation, source_event_at >= exported_at AS is_superseded,
           if(source_event_at >= exported_at, logged.fields, exported.fields) AS state,
           bool_or((exported.fields ->> column_name)
                   IS DISTINCT FROM (logged.fields ->> column_name)) AS differs
    FROM exported_records exported
    LEFT JOIN logged USING (source_table, record_id)
    JOIN source_columns USING (source_table)
    WHERE exported_at = (SELECT max(exported_at) FROM snapshot_lines) AND source_table <> 'orders'
    GROUP BY ALL
)
SELECT source_table, record_id,
       CASE WHEN is_superseded THEN 'superseded' WHEN coalesce(operation, 'd') = 'd' THEN 'added'
            WHEN differs THEN 'corrected' ELSE 'unchanged' END AS outcome,
       (is_superseded AND operation = 'd') IS NOT TRUE AS is_live,
       (state ->> 'updated_at')::TIMESTAMPTZ AS updated_at
FROM compared
