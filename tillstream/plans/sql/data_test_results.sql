-- Every data test with its layer and failures. Deletes don't block on their missing foreign keys.
-- uses: tested_columns, tested_cells, failing_test_values
WITH tests AS (
    SELECT layer, model_name, column_name,
           unnest(['not_null', if(is_key, 'unique', NULL),
                   if(parent IS NULL, NULL, 'relationships'),
                   if(allowed IS NULL, NULL, 'accepted_values')]) AS check_name
    FROM tested_columns
), sizes AS (
    SELECT model_name, column_name, count(*) AS size,
           count(*) FILTER (value IS NULL AND is_delete
                            AND column_name IN ('customer_id', 'order_id', 'product_id')) AS exempt
    FROM tested_cells GROUP BY ALL
), found AS (
    SELECT model_name, column_name, check_name,
           sum(if(check_name IN ('unique', 'accepted_values'), 1, row_count))::BIGINT AS total
    FROM failing_test_values GROUP BY ALL
)
SELECT layer, model_name, column_name, check_name, coalesce(size, 0) AS model_rows,
       coalesce(total, 0) AS failures,
       failures - if(check_name = 'not_null', coalesce(exempt, 0), 0) AS blocking_failures
FROM tests
LEFT JOIN sizes USING (model_name, column_name)
LEFT JOIN found USING (model_name, column_name, check_name)
WHERE check_name IS NOT NULL
