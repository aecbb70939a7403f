-- Neighbouring heartbeats more than a minute apart, and the changes strictly between them.
-- uses: readable_heartbeats, readable_changes
WITH gaps AS (
    SELECT ts_ms AS start_ms, lead(ts_ms) OVER (ORDER BY ts_ms) AS end_ms
    FROM readable_heartbeats
    QUALIFY end_ms - start_ms > 60000
)
SELECT make_timestamptz(start_ms * 1000) AS gap_start, make_timestamptz(end_ms * 1000) AS gap_end,
       end_ms - start_ms AS gap_ms, count(source_ts_ms) AS changes_in_gap,
       max(processing_latency_ms) AS max_latency_ms
FROM gaps LEFT JOIN readable_changes ON source_ts_ms > start_ms AND source_ts_ms < end_ms
GROUP BY ALL
