-- uses: order_metrics_rollup
SELECT * EXCLUDE (is_overall) FROM order_metrics_rollup WHERE NOT is_overall
