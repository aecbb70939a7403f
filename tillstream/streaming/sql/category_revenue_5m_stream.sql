-- Inserted items per five minutes and category.
-- uses: item_changes, dim_products
SELECT make_timestamptz(source_ts_ms // 300000 * 300000000) AS window_start, product_category,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_amount), 0)::DECIMAL(24, 2) AS revenue
FROM item_changes LEFT JOIN dim_products USING (product_id)
WHERE operation = 'c'
GROUP BY ALL
