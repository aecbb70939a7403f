-- uses: order_windows
SELECT * EXCLUDE (input, watermark_advanced_at) FROM order_windows WHERE input = 'log'
