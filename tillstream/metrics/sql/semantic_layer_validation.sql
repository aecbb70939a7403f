-- The declared entities, dimensions and metrics, with the profile of each column.
-- uses: dim_customers, dim_products, fct_orders, fct_order_items
WITH declared(model_name, element_kind, names) AS (VALUES
    ('dim_customers', 'primary_entity', ['customer_id']),
    ('dim_customers', 'dimension', ['full_name', 'country_name', 'customer_since_date']),
    ('dim_products', 'primary_entity', ['product_id']),
    ('dim_products', 'dimension', ['product_name', 'product_category', 'product_created_date']),
    ('fct_orders', 'primary_entity', ['order_id']),
    ('fct_orders', 'foreign_entity', ['customer_id']),
    ('fct_orders', 'dimension', ['order_date', 'order_status', 'is_cancelled', 'is_delivered']),
    ('fct_orders', 'metric',
     ['order_count', 'distinct_customer_count', 'gross_order_value', 'non_cancelled_order_value',
      'average_non_cancelled_order_value', 'processing_order_count', 'processing_order_value',
      'shipped_order_count', 'shipped_order_value', 'delivered_order_count',
      'cancelled_order_count', 'cancellation_rate', 'delivery_rate']),
    ('fct_order_items', 'primary_entity', ['order_item_id']),
    ('fct_order_items', 'foreign_entity', ['order_id', 'customer_id', 'product_id']),
    ('fct_order_items', 'dimension', ['order_date', 'order_status']),
    ('fct_order_items', 'metric',
     ['line_item_count', 'non_cancelled_units', 'delivered_units', 'product_order_value',
      'product_order_count', 'product_customer_count'])
), model_rows(model_name, fields) AS (
    SELECT 'dim_customers', to_json(m) FROM dim_customers m
    UNION ALL SELECT 'dim_products', to_json(m) FROM dim_products m
    UNION ALL SELECT 'fct_orders', to_json(m) FROM fct_orders m
    UNION ALL SELECT 'fct_order_items', to_json(m) FROM fct_order_items m
)
SELECT model_name, element_kind, element_name,
       if(element_kind = 'metric', NULL, count(fields) - count(fields ->> element_name))
           AS null_rows,
       if(element_kind = 'metric', NULL, count(DISTINCT fields ->> element_name))
           AS distinct_values,
       element_kind <> 'primary_entity' OR distinct_values = count(fields) AS is_valid
FROM (SELECT model_name, element_kind, unnest(names) AS element_name FROM declared)
LEFT JOIN model_rows USING (model_name)
GROUP BY model_name, element_kind, element_name
