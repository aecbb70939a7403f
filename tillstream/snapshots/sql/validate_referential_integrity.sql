-- The orphans under each foreign key in each export.
-- uses: exported_cells
WITH keys AS (
    SELECT unnest((SELECT list(DISTINCT exported_at) FROM snapshot_lines)) AS exported_at, *
    FROM (VALUES ('orders', 'customer_id', 'customers'), ('order_items', 'order_id', 'orders'),
                 ('order_items', 'product_id', 'products'))
        foreign_keys(child_table, child_column, parent_table)
)
SELECT keys.*, count(child.place) AS child_rows,
       count(child.place) FILTER (parent.value IS NULL) AS orphan_rows,
       count(child.place) FILTER (child.value IS NULL) AS null_keys,
       count(DISTINCT child.value) FILTER (parent.value IS NULL) AS missing_keys
FROM keys
LEFT JOIN exported_cells child
    ON child.exported_at = keys.exported_at AND child.source_table = child_table
    AND child.column_name = child_column
LEFT JOIN (SELECT DISTINCT * FROM exported_cells WHERE place = 1) parent
    ON parent.exported_at = keys.exported_at AND parent.source_table = parent_table
    AND parent.value = child.value
GROUP BY ALL
