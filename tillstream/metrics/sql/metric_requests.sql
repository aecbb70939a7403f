-- The dashboard's requests. Quotients are rounded half up in integer arithmetic.
-- uses: fct_orders, order_metrics_overview
WITH standing AS (
    SELECT (sum(order_amount) * 100)::HUGEINT AS cents, nullif(count(order_amount), 0) AS n
    FROM fct_orders WHERE NOT is_cancelled
), answers(request_no, group_value, metric_name, metric_value) AS (
    SELECT unnest([1, 1, 1, 2, 2, 2, 2]), NULL,
           unnest(['order_count', 'gross_order_value', 'non_cancelled_order_value',
                   'processing_order_count', 'processing_order_value', 'shipped_order_count',
                   'shipped_order_value']),
           unnest([order_count, gross_order_value, non_cancelled_order_value,
                   processing_order_count, processing_order_value, shipped_order_count,
                   shipped_order_value])::DECIMAL(28, 4)
    FROM order_metrics_overview
    UNION ALL
    SELECT 1, NULL, 'average_non_cancelled_order_value', ((2 * cents + n) // (2 * n))::BIGINT * 0.01
    FROM standing
    UNION ALL
    SELECT 3, NULL, unnest(['cancellation_rate', 'delivery_rate']),
           ((20000 * unnest([cancelled_order_count, delivered_order_count]) + order_count)
            // nullif(2 * order_count, 0)) * 0.0001
    FROM order_metrics_overview
    UNION ALL
    SELECT 4, order_status, unnest(['shipped_order_value', 'cancelled_order_count']),
           unnest([coalesce(sum(order_amount) FILTER (NOT is_cancelled), 0)::DECIMAL(24, 2),
                   count(*) FILTER (is_cancelled)])
    FROM fct_orders WHERE order_status IN ('SHIPPED', 'CANCELLED') GROUP BY order_status
)
SELECT request_no, 'answered' AS outcome, group_value, metric_name,
       metric_value::DECIMAL(28, 4) AS metric_value
FROM answers
UNION ALL
SELECT unnest([5, 6]), 'rejected', NULL, NULL, NULL
