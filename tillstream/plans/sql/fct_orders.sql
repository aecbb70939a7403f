-- The order fact.
-- uses: orders_current
SELECT order_id, customer_id, timezone('UTC', o.order_date)::DATE AS order_date,
       o.order_date AS order_placed_at, status AS order_status, total_amount AS order_amount,
       status = 'CANCELLED' AS is_cancelled, status = 'DELIVERED' AS is_delivered,
       created_at AS order_created_at, updated_at AS order_updated_at,
       last_changed_at AS source_last_changed_at, ingested_at
FROM orders_current o
