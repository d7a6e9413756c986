SELECT product_category, product_name, sum(quantity_ordered)::BIGINT AS units,
       sum(amount)::DOUBLE AS total_sales,
       rank() OVER (PARTITION BY product_category ORDER BY sum(amount) DESC) AS sales_rank
FROM (SELECT *, product_unit_price * quantity_ordered AS amount FROM flat_orders)
WHERE product_category IS NOT NULL AND product_name IS NOT NULL AND amount IS NOT NULL
GROUP BY product_category, product_name
QUALIFY sales_rank <= 5
