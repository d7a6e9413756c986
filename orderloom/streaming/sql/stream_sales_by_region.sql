WITH ${orderloom.quality.winning_messages}
SELECT region_id, region, date_trunc('month', order_date)::DATE AS month_start,
       count(*) AS order_lines,
       round(sum(product_unit_price * quantity_ordered), 2)::DOUBLE AS total_sales
FROM winners
JOIN model_products USING (product_id)
JOIN model_customers USING (customer_id)
JOIN model_countries USING (country_id)
JOIN model_regions USING (region_id)
GROUP BY ALL
