WITH ${orderloom.quality.export_source},
${orderloom.plans.flat_lines}
SELECT region, count(*) AS order_lines,
       sum(product_unit_price * quantity_ordered)::DOUBLE AS total_sales
FROM flat_lines
GROUP BY region
