-- Counts and durations of each move between statuses.
-- uses: order_status_history
WITH moves AS (
    SELECT previous_status, order_status, order_id, seconds_in_previous_status AS seconds,
           row_number() OVER (PARTITION BY previous_status, order_status ORDER BY seconds) AS place,
           count(*) OVER (PARTITION BY previous_status, order_status) AS n,
           count(*) OVER (PARTITION BY previous_status) AS exits
    FROM order_status_history WHERE previous_status IS NOT NULL AND order_status IS NOT NULL
)
SELECT previous_status, order_status, count(*) AS transition_count,
       count(DISTINCT order_id) AS order_count, count(*) / max(exits) AS share_of_exits,
       avg(seconds) AS average_seconds, min(seconds) FILTER (2 * place >= n) AS median_seconds,
       min(seconds) FILTER (10 * place >= 9 * n) AS p90_seconds, max(seconds) AS max_seconds
FROM moves
GROUP BY ALL
