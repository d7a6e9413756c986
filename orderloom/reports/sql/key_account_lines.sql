-- `account_lines`: the priced lines of the key accounts.
${orderloom.reports.priced_lines},
account_lines AS (
    SELECT *
    FROM priced
    JOIN (
        SELECT first_name || ' ' || last_name AS Name, max(customer_id) AS customer_id
        FROM model_customers
        GROUP BY ALL
    ) USING (customer_id)
    WHERE Name IN ('Orvane Teskwholt', 'Ilveth dul Marrowisk')
)
