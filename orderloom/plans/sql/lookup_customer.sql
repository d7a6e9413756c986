SELECT first_name || ' ' || last_name AS Name, max(customer_id) AS CustomerID
FROM model_customers
GROUP BY ALL
