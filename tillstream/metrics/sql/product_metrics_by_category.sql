-- The six item metrics per category.
-- uses: fct_order_items, dim_products
SELECT product_category, count(*) AS line_item_count,
       coalesce(sum(quantity) FILTER (stands), 0)::BIGINT AS non_cancelled_units,
       coalesce(sum(quantity) FILTER (order_status = 'DELIVERED'), 0)::BIGINT AS delivered_units,
       coalesce(sum(line_amount) FILTER (stands), 0)::DECIMAL(24, 2) AS product_order_value,
       count(DISTINCT order_id) FILTER (stands) AS product_order_count,
       count(DISTINCT customer_id) FILTER (stands) AS product_customer_count
FROM (SELECT *, order_status <> 'CANCELLED' AS stands FROM fct_order_items)
LEFT JOIN dim_products USING (product_id)
GROUP BY ALL
