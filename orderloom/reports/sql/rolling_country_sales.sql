WITH ${orderloom.reports.priced_lines}
SELECT country_id, country, order_date, sum(amount)::DOUBLE AS day_total,
       (sum(sum(amount)) OVER (
           PARTITION BY country_id ORDER BY order_date
           RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS trailing_total,
       (sum(sum(amount)) OVER (
           PARTITION BY country_id, year(order_date) ORDER BY order_date))::DOUBLE AS year_to_date
FROM priced JOIN model_customers USING (customer_id) JOIN model_countries USING (country_id)
GROUP BY country_id, country, order_date
