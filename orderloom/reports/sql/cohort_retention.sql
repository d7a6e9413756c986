WITH ${orderloom.reports.priced_lines},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_start) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('quarter', min(order_date))::DATE AS cohort_start
        FROM priced
        GROUP BY customer_id
    )
)
SELECT cohort_start, date_diff('quarter', cohort_start, order_date) AS quarters_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(amount)::DOUBLE AS total_sales
FROM priced JOIN members USING (customer_id)
GROUP BY ALL
