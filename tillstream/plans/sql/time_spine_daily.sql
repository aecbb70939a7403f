-- Four years before through thirty days after the newest landing.
SELECT unnest(generate_series(day - INTERVAL 4 YEAR, day + INTERVAL 30 DAY, INTERVAL 1 DAY))::DATE
           AS date_day
FROM (SELECT timezone('UTC', max(ingested_at))::DATE AS day FROM orders_cdc)
