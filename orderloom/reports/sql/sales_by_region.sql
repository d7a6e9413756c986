WITH ${orderloom.reports.priced_lines}
SELECT region AS Region, round(sum(amount), 2)::DOUBLE AS Total
FROM priced
JOIN model_customers USING (customer_id)
JOIN model_countries USING (country_id)
JOIN model_regions USING (region_id)
GROUP BY region_id, region
ORDER BY Total DESC, region_id
