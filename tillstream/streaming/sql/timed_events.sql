-- Order messages and heartbeats with their event time and the end of its five-minute window.
-- uses: order_changes, readable_heartbeats
SELECT *, (ts_ms // 300000 + 1) * 300000 AS end_ms
FROM (
    SELECT *, source_ts_ms AS ts_ms FROM order_changes
    UNION ALL BY NAME
    SELECT *, ts_ms AS heartbeat_ms FROM readable_heartbeats
)
