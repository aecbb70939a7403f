-- The four logs as one table. `fields` holds the whole row as JSON.
SELECT 'customers_cdc' AS log_name, customer_id AS record_id, to_json(e) AS fields, *
FROM customers_cdc e
UNION ALL BY NAME
SELECT 'products_cdc' AS log_name, product_id AS record_id, to_json(e) AS fields, *
FROM products_cdc e
UNION ALL BY NAME
SELECT 'orders_cdc' AS log_name, order_id AS record_id, to_json(e) AS fields, *
FROM orders_cdc e
UNION ALL BY NAME
SELECT 'order_items_cdc' AS log_name, order_item_id AS record_id, to_json(e) AS fields, *
FROM order_items_cdc e
