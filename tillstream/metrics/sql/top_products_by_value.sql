-- The 25 best-selling products in the United States and Canada.
-- uses: fct_order_items, dim_customers, dim_products
SELECT row_number() OVER (ORDER BY product_order_value DESC, product_id)::INTEGER AS value_rank, *
FROM (
    SELECT product_id, product_name, product_category,
           coalesce(sum(line_amount), 0)::DECIMAL(24, 2) AS product_order_value,
           coalesce(sum(quantity), 0)::BIGINT AS non_cancelled_units,
           count(DISTINCT order_id) AS product_order_count
    FROM fct_order_items
    JOIN dim_customers USING (customer_id)
    LEFT JOIN dim_products USING (product_id)
    WHERE order_status <> 'CANCELLED' AND product_id IS NOT NULL
      AND country_name IN ('United States', 'Canada')
    GROUP BY ALL
)
QUALIFY value_rank <= 25
