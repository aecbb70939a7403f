-- Each current order with its customer's country and the totals of its items.
-- uses: fct_orders, fct_order_items, dim_customers
SELECT fct_orders.*, country_name, lines, units, line_value
FROM fct_orders
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS lines, sum(quantity) AS units, sum(line_amount) AS line_value
    FROM fct_order_items GROUP BY ALL
) USING (order_id)
