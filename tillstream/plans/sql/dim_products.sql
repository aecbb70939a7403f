-- The product dimension.
-- uses: products_current
SELECT product_id, product_name,
       upper(regexp_replace(category, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'))
           AS product_category,
       unit_price AS current_unit_price, timezone('UTC', created_at)::DATE AS product_created_date,
       created_at AS product_created_at, updated_at AS product_updated_at,
       last_changed_at AS source_last_changed_at, ingested_at
FROM products_current
