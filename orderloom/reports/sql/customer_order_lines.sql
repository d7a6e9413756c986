WITH ${orderloom.reports.key_account_lines}
SELECT Name, product_name AS ProductName, order_date AS OrderDate,
       product_unit_price::DOUBLE AS ProductUnitPrice, quantity_ordered AS QuantityOrdered,
       round(amount, 2)::DOUBLE AS Total
FROM account_lines
ORDER BY Name, order_id
