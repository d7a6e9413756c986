WITH days AS (
    SELECT product_name, order_date, max(product_unit_price) AS price
    FROM flat_orders
    WHERE product_name IS NOT NULL AND product_unit_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY order_date)
              - row_number() OVER (PARTITION BY product_name, price ORDER BY order_date) AS run
    FROM days
)
SELECT product_name,
       row_number() OVER (PARTITION BY product_name ORDER BY min(order_date)) AS period_no,
       price AS product_unit_price, min(order_date) AS first_day, max(order_date) AS last_day,
       count(*) AS days_sold
FROM runs
GROUP BY product_name, price, run
