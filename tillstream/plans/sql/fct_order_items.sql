-- Current items of current orders.
-- uses: order_items_current, fct_orders
SELECT order_item_id, order_id, customer_id, product_id, order_date, order_placed_at, order_status,
       quantity, unit_price, line_amount,
       i.created_at AS order_item_created_at, i.updated_at AS order_item_updated_at,
       i.last_changed_at AS source_last_changed_at, i.ingested_at
FROM order_items_current i JOIN fct_orders USING (order_id)
