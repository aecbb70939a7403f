-- The status history under the fact's names.
-- uses: order_status_history
SELECT cdc_event_id AS order_status_transition_id, order_id, customer_id,
       timezone('UTC', h.order_date)::DATE AS order_date, h.order_date AS order_placed_at,
       previous_status AS previous_order_status, order_status AS new_order_status,
       transition_sequence, transition_type, previous_status_started_at, status_started_at,
       seconds_in_previous_status, total_amount AS order_amount,
       created_at AS order_created_at, updated_at AS order_updated_at,
       cdc_operation_code, cdc_operation_name, source_lsn, ingested_at, processing_latency_ms
FROM order_status_history h
