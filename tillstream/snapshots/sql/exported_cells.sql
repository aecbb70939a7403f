-- One row per source column of every well-formed line, as text.
-- uses: read_snapshot_csv, source_columns
SELECT exported_at, source_table, column_name, place, fields ->> column_name AS value
FROM (SELECT *, to_json(line) AS fields FROM read_snapshot_csv line WHERE NOT is_malformed)
JOIN source_columns USING (source_table)
