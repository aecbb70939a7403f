-- The columns of the four source tables, with their positions and types.
WITH tables(source_table, own_columns) AS (VALUES
    ('customers', ['customer_id bigint', 'first_name text', 'last_name text', 'email text',
                   'country text']),
    ('products', ['product_id bigint', 'product_name text', 'category text', 'unit_price price']),
    ('orders', ['order_id bigint', 'customer_id bigint', 'order_date time', 'status text',
                'total_amount amount']),
    ('order_items', ['order_item_id bigint', 'order_id bigint', 'product_id bigint', 'quantity int',
                     'unit_price price'])
)
SELECT source_table, place, split_part(entry, ' ', 1) AS column_name,
       split_part(entry, ' ', 2) AS kind
FROM (
    SELECT source_table, unnest(own_columns || ['created_at time', 'updated_at time']) AS entry,
           unnest(range(1, len(own_columns) + 3)) AS place
    FROM tables
)
