WITH ${orderloom.plans.joined_model}
SELECT region AS Region, product_category AS ProductCategory, year(order_date) AS Year,
       count(DISTINCT customer_id) AS Customers, count(*) AS OrderLines,
       round(sum(product_unit_price * quantity_ordered), 2)::DOUBLE AS Total
FROM joined
GROUP BY ALL
