-- The live metrics after daily deliveries, without their processing time.
-- uses: order_windows
SELECT * EXCLUDE (input) FROM order_windows WHERE input = 'deliveries'
