-- uses: order_metrics_rollup
SELECT * EXCLUDE (is_overall, country_name) FROM order_metrics_rollup WHERE is_overall
