WITH ${orderloom.reports.priced_lines},
asked AS (
    SELECT customer_name,
           (SELECT max(customer_id) FROM model_customers
            WHERE first_name || ' ' || last_name = customer_name) AS customer_id
    FROM (SELECT DISTINCT customer_name FROM flat_orders WHERE customer_name IS NOT NULL)
),
figures AS (
    SELECT 'customer_order_lines' AS report, customer_id, count(*) AS written, sum(round(amount, 2)) AS total
    FROM priced GROUP BY customer_id
    UNION ALL
    SELECT 'customer_total', customer_id, 1, round(sum(amount), 2) FROM priced GROUP BY customer_id
)
SELECT report, customer_name, customer_id,
       CASE WHEN customer_id IS NULL THEN 'unknown_name' WHEN written IS NULL THEN 'empty'
            ELSE 'written' END AS status,
       coalesce(written, 0) AS row_count,
       total::DOUBLE AS total_sum
FROM (SELECT *, unnest(['customer_order_lines', 'customer_total']) AS report FROM asked)
LEFT JOIN figures USING (report, customer_id)
