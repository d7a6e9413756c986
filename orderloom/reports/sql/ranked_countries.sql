-- `ranked`: each country with sales, ranked under its region's name before rounding.
${orderloom.reports.priced_lines},
ranked AS (
    SELECT country_id, region AS Region, country AS Country,
           round(sum(amount))::DOUBLE AS CountryTotal,
           rank() OVER (PARTITION BY region ORDER BY sum(amount) DESC) AS TotalRank
    FROM priced
    JOIN model_customers USING (customer_id)
    JOIN model_countries USING (country_id)
    JOIN model_regions USING (region_id)
    GROUP BY country_id, region, country
)
