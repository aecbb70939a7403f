-- The order log together with the readable order messages, each with its standard status.
-- uses: order_changes
SELECT *,
       upper(regexp_replace(status, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')) AS status_code,
       CASE WHEN operation = 'd' THEN 'DELETED' WHEN status_code = 'PENDING' THEN 'PLACED'
            ELSE status_code END AS order_status
FROM (
    SELECT *, true AS is_logged FROM orders_cdc
    UNION ALL BY NAME
    SELECT *, false AS is_logged FROM order_changes
)
