WITH ${orderloom.quality.export_source},
${orderloom.plans.built_model}
SELECT Region, round(sum(ProductUnitPrice * QuantityOrdered), 2)::DOUBLE AS Total
FROM built_lines
JOIN built_products USING (ProductID)
JOIN built_customers USING (CustomerID)
JOIN built_countries USING (CountryID)
JOIN built_regions USING (RegionID)
GROUP BY Region
ORDER BY Total DESC, Region
