-- The last well-formed line of each export, table and id, with its columns as JSON.
-- uses: read_snapshot_csv, source_columns
SELECT exported_at, source_table, (fields ->> column_name)::BIGINT AS record_id, fields
FROM (SELECT *, to_json(line) AS fields FROM read_snapshot_csv line)
JOIN (SELECT * FROM source_columns WHERE place = 1) USING (source_table)
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exported_at, source_table, record_id ORDER BY file_name DESC, line_no DESC) = 1
