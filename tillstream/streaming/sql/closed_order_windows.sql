-- The live metrics after the whole backlog, without their processing time.
-- uses: order_windows
SELECT * EXCLUDE (input) FROM order_windows WHERE input = 'backlog'
