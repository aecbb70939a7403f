-- Inserted items with the inserts of their orders, at most a minute apart.
-- uses: order_changes, item_changes
SELECT i.cdc_event_id AS item_event_id, o.cdc_event_id AS order_event_id, order_id, customer_id,
       o.source_event_at AS ordered_at, order_item_id, product_id, quantity, line_amount
FROM item_changes i JOIN order_changes o USING (order_id)
WHERE i.operation = 'c' AND o.operation = 'c' AND abs(i.source_ts_ms - o.source_ts_ms) <= 60000
