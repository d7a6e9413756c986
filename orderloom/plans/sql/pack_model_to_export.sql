WITH ${orderloom.plans.joined_model}
SELECT customer_id, chunk_no, customer_name AS Name, address AS Address, city AS City,
       country AS Country, region AS Region,
       string_agg(replace(product_name, ';', ','), ';' ORDER BY order_id) AS ProductName,
       string_agg(replace(product_category, ';', ','), ';' ORDER BY order_id) AS ProductCategory,
       string_agg(replace(product_category_description, ';', ','), ';' ORDER BY order_id)
           AS ProductCategoryDescription,
       string_agg(product_unit_price::TEXT, ';' ORDER BY order_id) AS ProductUnitPrice,
       string_agg(quantity_ordered::TEXT, ';' ORDER BY order_id) AS QuantityOrderded,
       string_agg(strftime(order_date, '%Y%m%d'), ';' ORDER BY order_id) AS OrderDate
FROM (
    SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY order_id) + 9999) // 10000
              AS chunk_no
    FROM joined
)
GROUP BY ALL
