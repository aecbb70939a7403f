-- The columns that must be filled, with their further tests: a key, a parent or a list of values.
WITH lists(list_name, allowed) AS (VALUES
    ('operations', ['r', 'c', 'u', 'd']),
    ('statuses', ['PLACED', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED']),
    ('history', ['PLACED', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'DELETED']),
    ('kinds', ['initial_state', 'status_change', 'deletion'])
), models(layer, model_name, entries) AS (VALUES
    ('staging', 'stg_customers_cdc', ['cdc_event_id', 'customer_id', 'cdc_operation:operations']),
    ('staging', 'stg_products_cdc', ['cdc_event_id', 'product_id', 'cdc_operation:operations']),
    ('staging', 'stg_orders_cdc',
     ['cdc_event_id', 'order_id', 'cdc_operation:operations', 'customer_id>stg_customers_cdc']),
    ('staging', 'stg_order_items_cdc',
     ['cdc_event_id', 'order_item_id', 'cdc_operation:operations', 'order_id',
      'product_id>stg_products_cdc']),
    ('silver', 'customers_current', ['customer_id']),
    ('silver', 'products_current', ['product_id']),
    ('silver', 'orders_current', ['order_id', 'customer_id>customers_current', 'status:statuses']),
    ('silver', 'order_items_current',
     ['order_item_id', 'order_id>orders_current', 'product_id>products_current', 'quantity',
      'line_amount']),
    ('silver', 'order_status_history',
     ['cdc_event_id', 'order_id', 'order_status:history', 'transition_type:kinds',
      'transition_sequence']),
    ('gold', 'dim_customers', ['customer_id', 'full_name', 'country_name']),
    ('gold', 'dim_products',
     ['product_id', 'product_name', 'product_category', 'current_unit_price']),
    ('gold', 'fct_orders',
     ['order_id', 'customer_id>dim_customers', 'order_date', 'order_status:statuses',
      'order_amount']),
    ('gold', 'fct_order_items',
     ['order_item_id', 'order_id>fct_orders', 'customer_id>dim_customers',
      'product_id>dim_products', 'order_date', 'order_status', 'quantity', 'unit_price',
      'line_amount']),
    ('gold', 'fct_order_status_transitions',
     ['order_status_transition_id', 'order_id', 'customer_id>dim_customers',
      'new_order_status:history', 'transition_sequence', 'transition_type:kinds',
      'status_started_at']),
    ('gold', 'time_spine_daily', ['date_day'])
)
SELECT layer, model_name, regexp_extract(entry, '^\w+') AS column_name, entry = first AS is_key,
       nullif(split_part(entry, '>', 2), '') AS parent, allowed
FROM (SELECT layer, model_name, entries[1] AS first, unnest(entries) AS entry FROM models)
LEFT JOIN lists ON list_name = split_part(entry, ':', 2)
