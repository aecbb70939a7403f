-- Every data line split into fields and typed; a malformed line has only nulls.
-- uses: source_columns
WITH lines AS (
    SELECT *, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields
    FROM snapshot_lines WHERE line_no <> 1
), cells AS (
    SELECT *,
           if(fields[place] LIKE '"%', replace(fields[place][2:-2], '""', '"'), fields[place])
               AS value,
           value = '' OR CASE kind
               WHEN 'text' THEN true
               WHEN 'bigint' THEN value NOT LIKE '%.%' AND try_cast(value AS BIGINT) IS NOT NULL
               WHEN 'int' THEN value NOT LIKE '%.%' AND try_cast(value AS INTEGER) IS NOT NULL
               WHEN 'price' THEN try_cast(value AS DECIMAL(12, 2)) IS NOT NULL
               WHEN 'amount' THEN try_cast(value AS DECIMAL(14, 2)) IS NOT NULL
               WHEN 'time' THEN try_cast(value AS TIMESTAMPTZ) IS NOT NULL
           END AS fits
    FROM lines JOIN source_columns USING (source_table)
), records AS (
    SELECT file_name, line_no, exported_at, source_table,
           (bool_and(fits AND array_to_string(fields, ',') = csv_line)
            AND max(len(fields)) = count(*)) IS NOT TRUE AS is_malformed,
           if(is_malformed, NULL, map(list(column_name), list(value))) AS cell
    FROM cells GROUP BY file_name, line_no, exported_at, source_table
)
SELECT * EXCLUDE (cell),
       try_cast(cell['customer_id'] AS BIGINT) AS customer_id,
       cell['first_name'] AS first_name, cell['last_name'] AS last_name,
       cell['email'] AS email, cell['country'] AS country,
       try_cast(cell['product_id'] AS BIGINT) AS product_id,
       cell['product_name'] AS product_name, cell['category'] AS category,
       try_cast(cell['unit_price'] AS DECIMAL(12, 2)) AS unit_price,
       try_cast(cell['order_id'] AS BIGINT) AS order_id,
       try_cast(cell['order_date'] AS TIMESTAMPTZ) AS order_date, cell['status'] AS status,
       try_cast(cell['total_amount'] AS DECIMAL(14, 2)) AS total_amount,
       try_cast(cell['order_item_id'] AS BIGINT) AS order_item_id,
       try_cast(cell['quantity'] AS INTEGER) AS quantity,
       try_cast(cell['created_at'] AS TIMESTAMPTZ) AS created_at,
       try_cast(cell['updated_at'] AS TIMESTAMPTZ) AS updated_at
FROM records
