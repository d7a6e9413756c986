-- `longest`: each customer's longest gap from one line to the next; the earliest of equal ones.
longest AS (
    SELECT *, order_date - previous_order_date AS gap_days
    FROM (
        SELECT customer_id,
               lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                   AS previous_order_date,
               order_date
        FROM order_details
    )
    WHERE previous_order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY gap_days DESC, order_date) = 1
)
