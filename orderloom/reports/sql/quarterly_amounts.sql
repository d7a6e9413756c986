-- `quarterly`: the exact amount per customer and calendar quarter.
${orderloom.reports.priced_lines},
quarterly AS (
    SELECT 'Q' || quarter(order_date) AS Quarter, year(order_date) AS Year,
           customer_id AS CustomerID, sum(amount) AS amount
    FROM priced
    GROUP BY ALL
)
