-- The events that start a version of a customer, each valid until the next start or delete.
-- uses: stg_customers_cdc
WITH events AS (
    SELECT *, row_number() OVER earlier AS event_no,
           NOT is_deleted AND (
               lag(is_deleted, 1, true) OVER earlier
               OR lag([first_name, last_name, email, country_name]) OVER earlier
                  IS DISTINCT FROM [first_name, last_name, email, country_name]) AS starts
    FROM stg_customers_cdc
    WINDOW earlier AS (
        PARTITION BY customer_id
        ORDER BY source_event_at, source_lsn NULLS FIRST, kafka_offset, cdc_event_id)
)
SELECT customer_id, count(*) FILTER (starts) OVER boundaries AS version_no,
       first_name, last_name, email, country_name, source_event_at AS valid_from,
       lead(source_event_at) OVER boundaries AS valid_to, valid_to IS NULL AS is_current
FROM events WHERE starts OR is_deleted
WINDOW boundaries AS (PARTITION BY customer_id ORDER BY event_no)
QUALIFY starts
