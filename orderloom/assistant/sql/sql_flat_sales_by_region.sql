SELECT region, sum(product_unit_price * quantity_ordered)::DOUBLE AS total_sales
FROM flat_orders
GROUP BY region
