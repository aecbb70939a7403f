-- Announced against delivered rows per file.
WITH delivered AS (
    SELECT exported_at, source_table, file_name, count(*) FILTER (line_no <> 1) AS lines
    FROM snapshot_lines GROUP BY ALL
)
SELECT exported_at, source_table, file_name, declared_rows AS expected_rows,
       coalesce(lines, 0) AS actual_rows,
       CASE WHEN declared_rows IS NULL THEN 'unannounced' WHEN lines IS NULL THEN 'missing'
            WHEN lines < declared_rows THEN 'short' WHEN lines > declared_rows THEN 'long'
            ELSE 'ok' END AS outcome,
       sum(coalesce(lines, 0) - coalesce(declared_rows, 0))
           OVER (PARTITION BY exported_at, source_table) = 0 AS table_complete
FROM delivered FULL JOIN snapshot_files USING (exported_at, source_table, file_name)
