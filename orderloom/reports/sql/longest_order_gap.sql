WITH ${orderloom.reports.longest_gaps}
SELECT customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName,
       country AS Country, order_date AS OrderDate, previous_order_date AS PreviousOrderDate,
       gap_days::DOUBLE AS MaxDaysWithoutOrder
FROM longest JOIN model_customers USING (customer_id) JOIN model_countries USING (country_id)
ORDER BY gap_days DESC, customer_id DESC
