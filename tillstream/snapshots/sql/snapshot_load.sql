-- The verdict on each export, and the rows of the newest accepted one.
-- uses: validate_row_counts, check_source_constraints, validate_referential_integrity
WITH findings AS (
    SELECT exported_at, unnest(['customers', 'products', 'orders', 'order_items']) AS source_table
    FROM validate_row_counts
    UNION ALL BY NAME
    SELECT exported_at, source_table, expected_rows, actual_rows FROM validate_row_counts
    UNION ALL BY NAME
    SELECT exported_at, source_table, 1 AS malformed_rows FROM read_snapshot_csv WHERE is_malformed
    UNION ALL BY NAME
    SELECT exported_at, source_table, failures AS constraint_failures FROM check_source_constraints
    UNION ALL BY NAME
    SELECT exported_at, child_table AS source_table, orphan_rows AS orphan_references
    FROM validate_referential_integrity
), totals AS (
    SELECT exported_at, source_table,
           coalesce(sum(COLUMNS(* EXCLUDE (exported_at, source_table))), 0)::BIGINT
    FROM findings WHERE source_table IN ('customers', 'products', 'orders', 'order_items')
    GROUP BY ALL
), verdicts AS (
    SELECT *, bool_and(expected_rows = actual_rows AND malformed_rows = 0
                       AND constraint_failures = 0 AND orphan_references = 0)
                  OVER (PARTITION BY exported_at) AS accepted
    FROM totals
)
SELECT *, if(exported_at = max(exported_at) FILTER (accepted) OVER (), actual_rows, 0)
              AS published_rows
FROM verdicts
