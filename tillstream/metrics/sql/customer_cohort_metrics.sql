-- Each monthly cohort of customers in each buying month.
-- uses: fct_orders, dim_customers
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', customer_since_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS members
    FROM dim_customers WHERE customer_since_date IS NOT NULL
)
SELECT cohort_month, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       count(DISTINCT customer_id) AS distinct_customer_count,
       coalesce(sum(order_amount) FILTER (NOT is_cancelled), 0)::DECIMAL(24, 2)
           AS non_cancelled_order_value,
       max(members) AS cohort_size, count(DISTINCT customer_id) / max(members) AS active_share
FROM fct_orders LEFT JOIN cohorts USING (customer_id)
GROUP BY ALL
