-- Order and item metrics per month and country.
-- uses: orders_with_line_totals
SELECT date_trunc('month', order_date)::DATE AS order_month, country_name, count(*) AS order_count,
       coalesce(sum(order_amount), 0)::DECIMAL(24, 2) AS gross_order_value,
       coalesce(sum(order_amount) FILTER (NOT is_cancelled), 0)::DECIMAL(24, 2)
           AS non_cancelled_order_value,
       coalesce(sum(lines), 0)::BIGINT AS line_item_count,
       coalesce(sum(units) FILTER (NOT is_cancelled), 0)::BIGINT AS non_cancelled_units,
       coalesce(sum(line_value) FILTER (NOT is_cancelled), 0)::DECIMAL(24, 2)
           AS product_order_value,
       count(DISTINCT customer_id) FILTER (NOT is_cancelled AND lines > 0) AS product_customer_count
FROM orders_with_line_totals
GROUP BY ALL
