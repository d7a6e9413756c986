WITH months AS (
    SELECT country, date_trunc('month', order_date)::DATE AS month_start,
           sum(product_unit_price * quantity_ordered) AS amount
    FROM flat_orders
    WHERE country IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
    HAVING amount IS NOT NULL
)
SELECT m.country, m.month_start, m.amount::DOUBLE AS total_sales,
       (m.amount - last_month.amount)::DOUBLE AS month_change,
       (m.amount - last_year.amount)::DOUBLE AS year_change
FROM months m
LEFT JOIN months last_month
    ON last_month.country = m.country AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.country = m.country AND last_year.month_start = m.month_start - INTERVAL 1 YEAR
