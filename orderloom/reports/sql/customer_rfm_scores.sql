WITH ${orderloom.reports.priced_lines},
activity AS (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
           count(DISTINCT order_date) AS order_days, sum(amount) AS amount,
           count(*) OVER () AS customers
    FROM priced
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_days, amount::DOUBLE AS total_sales,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // customers AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // customers AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // customers AS monetary_score
FROM activity
