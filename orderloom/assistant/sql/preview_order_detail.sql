SELECT order_id AS OrderID, customer_id AS CustomerID, product_id AS ProductID,
       order_date AS OrderDate, quantity_ordered AS QuantityOrdered
FROM order_details
ORDER BY order_id LIMIT 1000
