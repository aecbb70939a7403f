-- The offenders of every data test.
-- uses: tested_cells
SELECT model_name, column_name, 'not_null' AS check_name, row_key AS offender, count(*) AS row_count
FROM tested_cells WHERE value IS NULL GROUP BY ALL
UNION ALL
SELECT model_name, column_name, 'unique', value, count(value)
FROM tested_cells WHERE is_key GROUP BY ALL HAVING count(value) > 1
UNION ALL
SELECT model_name, column_name, 'accepted_values', value, count(*)
FROM tested_cells WHERE NOT list_contains(allowed, value) GROUP BY ALL
UNION ALL
SELECT child.model_name, child.column_name, 'relationships', child.value, count(*)
FROM tested_cells child
ANTI JOIN tested_cells other
    ON other.model_name = child.parent AND other.column_name = child.column_name
    AND other.value = child.value
WHERE child.parent IS NOT NULL AND child.value IS NOT NULL
GROUP BY ALL
