WITH gaps AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM order_details)
),
histories AS (
    SELECT customer_id, count(*) AS order_days, max(order_date) AS last_order_date,
           max(gap) AS longest_gap, max(max(order_date)) OVER () - max(order_date) AS days_silent
    FROM gaps
    GROUP BY customer_id
)
SELECT * FROM histories WHERE days_silent > longest_gap
