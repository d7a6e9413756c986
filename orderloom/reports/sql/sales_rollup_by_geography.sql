SELECT (3 - grouping(region) - grouping(country) - grouping(city))::BIGINT AS depth,
       region, country, city, count(*) AS order_lines, count(DISTINCT customer_name) AS buyers,
       sum(product_unit_price * quantity_ordered)::DOUBLE AS total_sales
FROM flat_orders
GROUP BY ROLLUP (region, country, city)
HAVING order_lines > 0
