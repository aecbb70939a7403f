-- Staged order events with the status in which each leaves its order.
-- uses: stg_orders_cdc
SELECT *,
       upper(regexp_replace(status, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS status_code,
       CASE WHEN is_deleted THEN 'DELETED' WHEN status_code = 'PENDING' THEN 'PLACED'
            ELSE status_code END AS order_status
FROM stg_orders_cdc
