-- The failures of each constraint in each export.
-- uses: exported_cells, source_columns
WITH rules AS (
    SELECT source_table, column_name,
           CASE WHEN column_name IN ('email', 'product_name') THEN 255
                WHEN column_name = 'status' THEN 30 ELSE 100 END AS longest,
           unnest(['not_null', if(place = 1 OR column_name = 'email', 'unique', NULL),
                   CASE kind WHEN 'text' THEN 'max_length' WHEN 'int' THEN 'positive'
                        WHEN 'price' THEN 'non_negative' WHEN 'amount' THEN 'non_negative' END])
               AS check_name
    FROM source_columns
), checks AS (
    SELECT unnest((SELECT list(DISTINCT exported_at) FROM snapshot_lines)) AS exported_at, *
    FROM rules WHERE check_name IS NOT NULL
)
SELECT exported_at, source_table, column_name, check_name,
       coalesce(sum(CASE check_name
           WHEN 'not_null' THEN if(value IS NULL, n, 0)
           WHEN 'unique' THEN if(value IS NOT NULL AND n > 1, 1, 0)
           WHEN 'max_length' THEN if(length(value) > longest, n, 0)
           WHEN 'non_negative' THEN if(try_cast(value AS DOUBLE) < 0, n, 0)
           WHEN 'positive' THEN if(try_cast(value AS DOUBLE) <= 0, n, 0)
       END), 0)::BIGINT AS failures
FROM checks
LEFT JOIN (SELECT *, count(*) AS n FROM exported_cells GROUP BY ALL)
    USING (exported_at, source_table, column_name)
GROUP BY ALL
