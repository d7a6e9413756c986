WITH ${orderloom.reports.priced_lines}
SELECT country AS Country, round(sum(amount))::DOUBLE AS Total
FROM priced JOIN model_customers USING (customer_id) JOIN model_countries USING (country_id)
GROUP BY country_id, country
ORDER BY Total DESC, country_id
