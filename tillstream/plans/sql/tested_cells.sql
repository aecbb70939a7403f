-- One row per tested column and row of every model, with the row's key and whether it is a delete.
-- uses: stg_customers_cdc, stg_products_cdc, stg_orders_cdc, stg_order_items_cdc
-- uses: dim_customers, dim_products, fct_order_items, fct_order_status_transitions
-- uses: time_spine_daily, tested_columns
WITH model_rows(model_name, fields) AS (
    SELECT 'stg_customers_cdc', to_json(m) FROM stg_customers_cdc m
    UNION ALL SELECT 'stg_products_cdc', to_json(m) FROM stg_products_cdc m
    UNION ALL SELECT 'stg_orders_cdc', to_json(m) FROM stg_orders_cdc m
    UNION ALL SELECT 'stg_order_items_cdc', to_json(m) FROM stg_order_items_cdc m
    UNION ALL SELECT 'customers_current', to_json(m) FROM customers_current m
    UNION ALL SELECT 'products_current', to_json(m) FROM products_current m
    UNION ALL SELECT 'orders_current', to_json(m) FROM orders_current m
    UNION ALL SELECT 'order_items_current', to_json(m) FROM order_items_current m
    UNION ALL SELECT 'order_status_history', to_json(m) FROM order_status_history m
    UNION ALL SELECT 'dim_customers', to_json(m) FROM dim_customers m
    UNION ALL SELECT 'dim_products', to_json(m) FROM dim_products m
    UNION ALL SELECT 'fct_orders', to_json(m) FROM fct_orders m
    UNION ALL SELECT 'fct_order_items', to_json(m) FROM fct_order_items m
    UNION ALL SELECT 'fct_order_status_transitions', to_json(m) FROM fct_order_status_transitions m
    UNION ALL SELECT 'time_spine_daily', to_json(m) FROM time_spine_daily m
)
SELECT model_name, tested.column_name, tested.is_key, tested.parent, tested.allowed,
       fields ->> tested.column_name AS value, fields ->> keys.column_name AS row_key,
       coalesce(fields ->> 'cdc_operation', fields ->> 'cdc_operation_code') = 'd' AS is_delete
FROM model_rows
JOIN tested_columns tested USING (model_name)
JOIN (SELECT * FROM tested_columns WHERE is_key) keys USING (model_name)
