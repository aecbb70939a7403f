-- Each item with its order, customer and product.
-- uses: fct_order_items, fct_orders, dim_customers, dim_products
SELECT i.order_id, i.customer_id, full_name AS customer_full_name, email, country_name,
       customer_created_at, customer_updated_at, i.order_date,
       strftime(timezone('UTC', i.order_placed_at), '%H:%M:%S.%f') AS order_time,
       i.order_placed_at, i.order_status, order_amount AS total_amount, is_cancelled, is_delivered,
       order_created_at, order_updated_at, o.ingested_at AS order_ingested_at,
       order_item_id, quantity, unit_price AS product_unit_price, line_amount,
       order_item_created_at AS line_item_created_at, order_item_updated_at AS line_item_updated_at,
       i.ingested_at AS line_item_ingested_at,
       i.product_id, product_name, product_category, product_created_at, product_updated_at
FROM fct_order_items i
JOIN dim_customers USING (customer_id)
JOIN dim_products USING (product_id)
JOIN fct_orders o USING (order_id)
