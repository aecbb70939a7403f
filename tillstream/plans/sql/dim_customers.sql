-- The customer dimension.
-- uses: customers_current
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
       country_name, timezone('UTC', created_at)::DATE AS customer_since_date,
       created_at AS customer_created_at, updated_at AS customer_updated_at,
       last_changed_at AS source_last_changed_at, ingested_at
FROM customers_current
