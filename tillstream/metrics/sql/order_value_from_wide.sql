-- The wide table per country and category, with each order's total on one line only.
-- uses: wide_order_items_analytics
SELECT country_name, product_category, count(*) AS line_item_count,
       coalesce(sum(line_amount), 0)::DECIMAL(24, 2) AS line_value,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount) FILTER (line = 1), 0)::DECIMAL(24, 2) AS order_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category, order_id) AS line
    FROM wide_order_items_analytics
)
GROUP BY ALL
