-- Daily totals of the five real-time outputs.
-- uses: customer_changes, product_changes, order_changes, item_changes, closed_order_windows
WITH written(sink, event_at, key, amount) AS (
    SELECT 'customers_cdc', source_event_at, customer_id, NULL FROM customer_changes
    UNION ALL SELECT 'products_cdc', source_event_at, product_id, unit_price FROM product_changes
    UNION ALL SELECT 'orders_cdc', source_event_at, order_id, total_amount FROM order_changes
    UNION ALL
    SELECT 'order_items_cdc', source_event_at, order_item_id, line_amount FROM item_changes
    UNION ALL
    SELECT 'order_metrics_5m', window_start, epoch_ms(window_start), gross_revenue
    FROM closed_order_windows
)
SELECT sink, timezone('UTC', event_at)::DATE AS sink_day, count(*) AS row_count,
       count(DISTINCT key) AS key_count, sum(amount)::DECIMAL(38, 2) AS amount
FROM written
GROUP BY ALL
