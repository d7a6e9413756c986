WITH ${orderloom.reports.priced_lines}
SELECT first_name || ' ' || last_name AS Name, round(sum(amount), 2)::DOUBLE AS Total
FROM priced JOIN model_customers USING (customer_id)
GROUP BY customer_id, Name
ORDER BY Total DESC, customer_id
